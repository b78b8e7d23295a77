WITH tidy AS (
    SELECT * REPLACE (
        nullif(nullif(trim(flight_number, e' \t\r\n'), ''), 'nan') AS flight_number,
        nullif(nullif(trim(airline_code, e' \t\r\n'), ''), 'nan') AS airline_code,
        nullif(nullif(trim(origin_airport, e' \t\r\n'), ''), 'nan') AS origin_airport,
        nullif(nullif(trim(destination_airport, e' \t\r\n'), ''), 'nan') AS destination_airport,
        nullif(nullif(trim(status, e' \t\r\n'), ''), 'nan') AS status,
        TRY_CAST(trunc(delay_minutes) AS INT) AS delay_minutes)
    FROM load_raw_flights
), complete AS (
    SELECT flight_number || strftime(scheduled_departure_utc, '_%Y-%m-%d %H:%M:%S+00:00_')
        || origin_airport || '_' || destination_airport AS source_id, *
    FROM tidy
    WHERE source_id IS NOT NULL AND scheduled_arrival_utc IS NOT NULL
)
SELECT * EXCLUDE (extract_id, record_no, record_source, ingested_at),
    min(ingested_at) OVER (PARTITION BY source_id) AS created_at
FROM complete
QUALIFY row_number() OVER (
    PARTITION BY source_id ORDER BY ingested_at DESC, extract_id DESC, record_no DESC) = 1
