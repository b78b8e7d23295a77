SELECT flight_id,
    least(1, 0.35 * least(wx_hub_precipitation / 5, 1) + 0.40 * least(wx_hub_snowfall / 2, 1)
        + 0.25 * least(wx_hub_wind_speed_10m / 40, 1) + 0.10 * hub_precip_any + 0.10 * hub_snow_any
        + 0.15 * hub_wind_strong + 0.15 * hub_gust_strong
        + CASE WHEN wx_hub_weather_code > 70 THEN 0.40 WHEN wx_hub_weather_code > 50 THEN 0.20
               WHEN wx_hub_weather_code > 20 THEN 0.10 ELSE 0 END) AS hub_weather_score,
    least(1, 0.35 * other_precip_any + 0.40 * other_snow_any + 0.30 * other_wind_strong
        + 0.25 * other_gust_strong + 0.20 * least(wx_other_precipitation / 5, 1))
        AS other_weather_score
FROM (
    SELECT flight_id, coalesce(COLUMNS(* EXCLUDE (flight_id, station))::DOUBLE, 0)
    FROM flight_weather
)
