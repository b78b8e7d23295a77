SELECT origin_airport, hour_utc, n_flights, n_late15, mean_delay_min, recorded_at,
    temperature_celsius, humidity_pct, visibility_km, wind_speed_kmh, conditions
FROM (
    SELECT origin_airport, date_trunc('hour', scheduled_departure_utc) AS hour_utc,
        count(*) AS n_flights, count(*) FILTER (delay_minutes >= 15) AS n_late15,
        avg(delay_minutes) AS mean_delay_min
    FROM load_cleaned_flights GROUP BY ALL
)
LEFT JOIN load_cleaned_observations
    ON location_code = origin_airport AND date_trunc('hour', recorded_at) = hour_utc
QUALIFY row_number() OVER (
    PARTITION BY origin_airport, hour_utc ORDER BY recorded_at DESC, run_date DESC) = 1
