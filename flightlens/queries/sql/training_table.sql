SELECT flight_id, movement, airline_iata, airline_icao, other_airport_icao, codeshare_status,
    is_cargo, aircraft_model,
    month(dep_sched_utc)::INT AS "month", (isodow(dep_sched_utc) - 1)::INT AS dow,
    hour(dep_sched_utc)::INT AS "hour", minute(dep_sched_utc)::INT AS "minute",
    (dow >= 5)::INT AS is_weekend,
    ("hour" BETWEEN 6 AND 10 OR "hour" BETWEEN 16 AND 20)::INT AS is_peak_wave,
    temperature_2m, wind_speed_10m, wind_direction_10m, wind_gusts_10m, snowfall, rain,
    precipitation, snow_depth, cloud_cover_low, cloud_cover_mid, cloud_cover_high, cloud_cover,
    surface_pressure, weather_code, relative_humidity_2m, dew_point_2m, apparent_temperature,
    vapour_pressure_deficit
FROM flights_with_delays f
LEFT JOIN airports a USING (airport_iata)
LEFT JOIN station_weather w
    ON w.airport_icao = a.airport_icao AND w.hour_utc = date_trunc('hour', f.dep_sched_utc)
WHERE dep_sched_utc IS NOT NULL
