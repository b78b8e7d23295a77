-- The last loaded row of each station and hour, with NaN as null.
SELECT airport_icao, hour_utc,
    CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (weather_id, airport_icao, hour_utc)))
        THEN COLUMNS(* EXCLUDE (weather_id, airport_icao, hour_utc)) END
FROM (
    SELECT * REPLACE (
        upper(trim(airport_icao, e' \t\r\n')) AS airport_icao,
        make_timestamp(epoch_us(hour_utc)) AS hour_utc)
    FROM weather_hourly
)
WHERE airport_icao <> '' AND hour_utc IS NOT NULL
QUALIFY weather_id = max(weather_id) OVER (PARTITION BY airport_icao, hour_utc)
