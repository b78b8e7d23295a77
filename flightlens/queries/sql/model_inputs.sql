SELECT texts.*,
    prev_best_utc, prev_delay_min, prev_delay_min_safe, prev_late15_safe, prev_late30_safe,
    [wx_hub_temperature_2m, wx_hub_precipitation, wx_hub_rain, wx_hub_snowfall,
     wx_hub_wind_speed_10m, wx_hub_wind_direction_10m, wx_hub_wind_gusts_10m,
     wx_hub_weather_code, wx_hub_surface_pressure, wx_hub_cloud_cover, wx_hub_cloud_cover_low,
     wx_hub_cloud_cover_mid, wx_hub_cloud_cover_high, wx_hub_relative_humidity_2m,
     wx_hub_dew_point_2m, wx_hub_apparent_temperature, wx_hub_boundary_layer_height,
     wx_hub_wet_bulb_temperature_2m, wx_hub_is_day, wx_hub_sunshine_duration]
        AS wx_hub,
    [wx_other_temperature_2m, wx_other_precipitation, wx_other_rain, wx_other_snowfall,
     wx_other_wind_speed_10m, wx_other_wind_direction_10m, wx_other_wind_gusts_10m,
     wx_other_weather_code, wx_other_surface_pressure, wx_other_cloud_cover,
     wx_other_cloud_cover_low, wx_other_cloud_cover_mid, wx_other_cloud_cover_high,
     wx_other_relative_humidity_2m, wx_other_dew_point_2m, wx_other_apparent_temperature,
     wx_other_boundary_layer_height, wx_other_wet_bulb_temperature_2m, wx_other_is_day,
     wx_other_sunshine_duration]
        AS wx_other,
    [hub_dep_cnt_pm1h, hub_arr_cnt_pm1h, hub_dep_cnt_pm2h, hub_arr_cnt_pm2h,
     air_departure_cnt_pm1h, air_departure_cnt_pm2h, air_arrival_cnt_pm1h, air_arrival_cnt_pm2h]
        AS congestion,
    route_mean_delay_past, route_rate15_past, air_mean_delay_past,
    [hub_wind_strong, hub_gust_strong, hub_precip_any, hub_snow_any, other_wind_strong,
     other_gust_strong, other_precip_any, other_snow_any]
        AS weather_flags,
    [ans_traffic_dep_cnt, ans_traffic_arr_cnt, ans_traffic_tot_cnt, ans_traffic_dep_ifr_cnt,
     ans_traffic_arr_ifr_cnt, ans_traffic_tot_ifr_cnt, ans_atfm_arrivals_cnt,
     ans_atfm_atfm_arr_delay_min_total, ans_atfm_arrivals_delayed_cnt,
     ans_atfm_arrivals_delayed15_cnt, ans_atfm_atfm_arr_delay_min_per_arrival,
     ans_atfm_arrivals_delayed_rate, ans_atfm_arrivals_delayed15_rate]
        AS daily_figures,
    ref_year, sched_hour, sched_dow, sched_month, is_weekend
FROM (
    SELECT flight_id,
        coalesce(movement, '__MISSING__') AS movement,
        coalesce(is_cargo::VARCHAR, '__MISSING__') AS is_cargo,
        coalesce(airline_iata, '__MISSING__') AS airline_iata,
        coalesce(airline_icao, '__MISSING__') AS airline_icao,
        coalesce(aircraft_model, '__MISSING__') AS aircraft_model,
        coalesce(other_airport_iata, '__MISSING__') AS other_airport_iata,
        coalesce(other_airport_icao, '__MISSING__') AS other_airport_icao,
        coalesce(other_airport_name, '__MISSING__') AS other_airport_name,
        coalesce(other_airport_tz, '__MISSING__') AS other_airport_tz
    FROM labelled_flights
) texts
JOIN numeric_inputs USING (flight_id)
