SELECT request_id, flight_id,
    coalesce(o.wind_speed_10m, wx_hub_wind_speed_10m) AS wx_hub_wind_speed_10m,
    coalesce(o.wind_gusts_10m, wx_hub_wind_gusts_10m) AS wx_hub_wind_gusts_10m,
    coalesce(o.precipitation, wx_hub_precipitation) AS wx_hub_precipitation,
    coalesce(o.snowfall, wx_hub_snowfall) AS wx_hub_snowfall,
    coalesce(o.weather_code, wx_hub_weather_code) AS wx_hub_weather_code,
    coalesce(o.visibility, wx_hub_visibility) AS wx_hub_visibility,
    coalesce((o.wind_speed_10m >= 25)::INT, hub_wind_strong) AS hub_wind_strong,
    coalesce((o.wind_gusts_10m >= 40)::INT, hub_gust_strong) AS hub_gust_strong,
    CASE WHEN o.snowfall > 0 THEN 1 ELSE coalesce((o.precipitation > 0)::INT, hub_precip_any) END
        AS hub_precip_any,
    coalesce((o.snowfall > 0)::INT, hub_snow_any) AS hub_snow_any,
    coalesce(o.prev_delay_min_safe, f.prev_delay_min_safe) AS prev_delay_min_safe,
    coalesce((o.prev_delay_min_safe >= 15)::INT, prev_late15_safe) AS prev_late15_safe,
    coalesce((o.prev_delay_min_safe >= 30)::INT, prev_late30_safe) AS prev_late30_safe,
    coalesce(o.hub_dep_1h, hub_dep_cnt_pm1h) AS hub_dep_cnt_pm1h,
    coalesce(o.hub_arr_1h, hub_arr_cnt_pm1h) AS hub_arr_cnt_pm1h,
    coalesce(o.hub_dep_1h * 5 / 3, hub_dep_cnt_pm2h) AS hub_dep_cnt_pm2h,
    coalesce(o.hub_arr_1h * 5 / 3, hub_arr_cnt_pm2h) AS hub_arr_cnt_pm2h,
    coalesce(o.hub_dep_1h * 0.15, air_departure_cnt_pm1h) AS air_departure_cnt_pm1h,
    coalesce(o.hub_dep_1h * 0.15 * 5 / 3, air_departure_cnt_pm2h) AS air_departure_cnt_pm2h,
    coalesce(o.hub_arr_1h * 0.15, air_arrival_cnt_pm1h) AS air_arrival_cnt_pm1h,
    coalesce(o.hub_arr_1h * 0.15 * 5 / 3, air_arrival_cnt_pm2h) AS air_arrival_cnt_pm2h
FROM requested_flights
JOIN feature_table f USING (flight_id)
JOIN (
    SELECT request_id,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (request_id, number_raw, sched_text))::DOUBLE)
            THEN COLUMNS(* EXCLUDE (request_id, number_raw, sched_text))::DOUBLE END
    FROM flight_requests
) o USING (request_id)
