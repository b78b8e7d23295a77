SELECT flight_id, movement, airport_iata, number_raw, airline_icao, aircraft_modes,
    other_airport_icao, dep_delay_min, arr_delay_min, arr_delay_bucket_5_15_30, sched_utc,
    ref_ts_utc, ref_hour_utc, best_utc, y_delay_min, y_bin15, y_bin30, prev_best_utc,
    prev_delay_min, prev_delay_min_safe, prev_late15_safe, prev_late30_safe,
    wx_hub_precipitation, wx_hub_snow_depth, wx_hub_visibility, wx_hub_vapour_pressure_deficit,
    wx_hub_wind_speed_10m, wx_other_precipitation, wx_other_snow_depth, wx_other_visibility,
    wx_other_vapour_pressure_deficit, wx_other_wind_speed_10m
FROM labelled_flights
JOIN previous_leg USING (flight_id)
JOIN weather_at_flights USING (flight_id)
