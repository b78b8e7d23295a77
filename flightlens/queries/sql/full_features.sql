SELECT flight_id, movement, airport_iata, number_raw, sched_utc, y_delay_min, prev_delay_min_safe,
    hub_dep_cnt_pm1h, hub_arr_cnt_pm1h, hub_dep_cnt_pm2h, hub_arr_cnt_pm2h,
    air_departure_cnt_pm1h, air_departure_cnt_pm2h, air_arrival_cnt_pm1h, air_arrival_cnt_pm2h,
    route_mean_delay_past, route_rate15_past, air_mean_delay_past, hub_wind_strong,
    hub_gust_strong, hub_precip_any, hub_snow_any, other_wind_strong, other_gust_strong,
    other_precip_any, other_snow_any, ref_year, sched_hour_utc, ref_date, ans_traffic_tot_cnt,
    ans_atfm_arrivals_cnt, ans_atfm_atfm_arr_delay_min_per_arrival
FROM feature_table
