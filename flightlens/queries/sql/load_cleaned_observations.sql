SELECT run_date, place AS location_code, recorded_at, temperature_celsius, humidity_pct,
    visibility_km, wind_speed_kmh, conditions
FROM (
    SELECT *, ingested_at::DATE AS run_date, trim(location_code, e' \t\r\n') AS place
    FROM load_raw_observations
)
WHERE place <> '' AND recorded_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_date, place, recorded_at ORDER BY ingested_at DESC, poll_id DESC) = 1
