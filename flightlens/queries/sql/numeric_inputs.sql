-- The models' 82 numeric inputs, with 0 for whatever is missing or not finite.
SELECT flight_id,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (flight_id))::DOUBLE)
        THEN COLUMNS(* EXCLUDE (flight_id))::DOUBLE ELSE 0 END
FROM (
    SELECT flight_id, epoch_us(prev_best_utc) * 1e3 AS prev_best_utc,
        prev_delay_min, prev_delay_min_safe, prev_late15_safe, prev_late30_safe,
        wx_hub_temperature_2m, wx_hub_precipitation, wx_hub_rain, wx_hub_snowfall,
        wx_hub_wind_speed_10m, wx_hub_wind_direction_10m, wx_hub_wind_gusts_10m,
        wx_hub_weather_code, wx_hub_surface_pressure, wx_hub_cloud_cover,
        wx_hub_cloud_cover_low, wx_hub_cloud_cover_mid, wx_hub_cloud_cover_high,
        wx_hub_relative_humidity_2m, wx_hub_dew_point_2m, wx_hub_apparent_temperature,
        wx_hub_boundary_layer_height, wx_hub_wet_bulb_temperature_2m, wx_hub_is_day,
        wx_hub_sunshine_duration, wx_other_temperature_2m, wx_other_precipitation,
        wx_other_rain, wx_other_snowfall, wx_other_wind_speed_10m, wx_other_wind_direction_10m,
        wx_other_wind_gusts_10m, wx_other_weather_code, wx_other_surface_pressure,
        wx_other_cloud_cover, wx_other_cloud_cover_low, wx_other_cloud_cover_mid,
        wx_other_cloud_cover_high, wx_other_relative_humidity_2m, wx_other_dew_point_2m,
        wx_other_apparent_temperature, wx_other_boundary_layer_height,
        wx_other_wet_bulb_temperature_2m, wx_other_is_day, wx_other_sunshine_duration,
        hub_dep_cnt_pm1h, hub_arr_cnt_pm1h, hub_dep_cnt_pm2h, hub_arr_cnt_pm2h,
        air_departure_cnt_pm1h, air_departure_cnt_pm2h, air_arrival_cnt_pm1h,
        air_arrival_cnt_pm2h, route_mean_delay_past, route_rate15_past, air_mean_delay_past,
        hub_wind_strong, hub_gust_strong, hub_precip_any, hub_snow_any, other_wind_strong,
        other_gust_strong, other_precip_any, other_snow_any, ans_traffic_dep_cnt,
        ans_traffic_arr_cnt, ans_traffic_tot_cnt, ans_traffic_dep_ifr_cnt,
        ans_traffic_arr_ifr_cnt, ans_traffic_tot_ifr_cnt, ans_atfm_arrivals_cnt,
        ans_atfm_atfm_arr_delay_min_total, ans_atfm_arrivals_delayed_cnt,
        ans_atfm_arrivals_delayed15_cnt, ans_atfm_atfm_arr_delay_min_per_arrival,
        ans_atfm_arrivals_delayed_rate, ans_atfm_arrivals_delayed15_rate, ref_year,
        0 AS sched_hour, 0 AS sched_dow, 0 AS sched_month, 0 AS is_weekend
    FROM feature_table
)
