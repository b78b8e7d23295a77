WITH cells AS (
    SELECT poll_id, location_no, airport_iata, fetched_at, stations,
        (generate_subscripts(hourly ->> '$.time[*]', 1) - 1)::INT AS hour_no,
        unnest(hourly ->> '$.time[*]') AS hour_text,
        unnest(hourly ->> '$.temperature_2m[*]') AS temperature_2m,
        unnest(hourly ->> '$.relative_humidity_2m[*]') AS relative_humidity_2m,
        unnest(hourly ->> '$.apparent_temperature[*]') AS apparent_temperature,
        unnest(hourly ->> '$.precipitation[*]') AS precipitation,
        unnest(hourly ->> '$.snowfall[*]') AS snowfall,
        unnest(hourly ->> '$.snow_depth[*]') AS snow_depth,
        unnest(hourly ->> '$.rain[*]') AS rain,
        unnest(hourly ->> '$.weather_code[*]') AS weather_code,
        unnest(hourly ->> '$.surface_pressure[*]') AS surface_pressure,
        unnest(hourly ->> '$.cloud_cover[*]') AS cloud_cover,
        unnest(hourly ->> '$.cloud_cover_low[*]') AS cloud_cover_low,
        unnest(hourly ->> '$.cloud_cover_mid[*]') AS cloud_cover_mid,
        unnest(hourly ->> '$.cloud_cover_high[*]') AS cloud_cover_high,
        unnest(hourly ->> '$.visibility[*]') AS visibility,
        unnest(hourly ->> '$.vapour_pressure_deficit[*]') AS vapour_pressure_deficit,
        unnest(hourly ->> '$.wind_speed_10m[*]') AS wind_speed_10m,
        unnest(hourly ->> '$.wind_direction_10m[*]') AS wind_direction_10m,
        unnest(hourly ->> '$.wind_gusts_10m[*]') AS wind_gusts_10m,
        unnest(hourly ->> '$.is_day[*]') AS is_day,
        unnest(hourly ->> '$.dew_point_2m[*]') AS dew_point_2m,
        unnest(hourly ->> '$.wet_bulb_temperature_2m[*]') AS wet_bulb_temperature_2m,
        unnest(hourly ->> '$.boundary_layer_height[*]') AS boundary_layer_height,
        unnest(hourly ->> '$.sunshine_duration[*]') AS sunshine_duration
    FROM forecast_locations
)
SELECT poll_id, location_no, hour_no, airport_iata, fetched_at,
    stations[location_no + 1] AS airport_icao, parse_utc(hour_text) AS hour_utc,
    TRY_CAST(COLUMNS(* EXCLUDE (
        poll_id, location_no, hour_no, airport_iata, fetched_at, stations, hour_text)) AS DOUBLE)
FROM cells
WHERE hour_no IS NOT NULL
