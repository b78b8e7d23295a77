SELECT poll_id, location_no, stations[location_no + 1] AS airport_icao, n_times,
    array_to_string(list_sort([m FOR m IN measures IF (hourly ->> m) IS NULL]), ',')
        AS missing_measures,
    coalesce(array_to_string(list_sort(list_distinct(
        [k FOR k IN json_keys(hourly) IF k <> 'time' AND k NOT IN measures])), ','), '')
        AS extra_keys,
    len([m FOR m IN measures
         IF (hourly ->> m) IS NOT NULL AND json_array_length(hourly ->> m) <> n_times]) = 0
        AS lengths_ok
FROM (
    SELECT *, coalesce(len(hourly ->> '$.time[*]'), 0)::INT AS n_times,
        ['temperature_2m', 'relative_humidity_2m', 'apparent_temperature', 'precipitation',
         'snowfall', 'snow_depth', 'rain', 'weather_code', 'surface_pressure', 'cloud_cover',
         'cloud_cover_low', 'cloud_cover_mid', 'cloud_cover_high', 'visibility',
         'vapour_pressure_deficit', 'wind_speed_10m', 'wind_direction_10m', 'wind_gusts_10m',
         'is_day', 'dew_point_2m', 'wet_bulb_temperature_2m', 'boundary_layer_height',
         'sunshine_duration']
            AS measures
    FROM forecast_locations
)
UNION ALL BY NAME
SELECT poll_id, -1 AS location_no
FROM forecast_documents ANTI JOIN forecast_locations USING (poll_id)
