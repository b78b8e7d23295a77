SELECT DISTINCT * EXCLUDE (extract_id, record_no, record_source, ingested_at)
FROM load_raw_flights
WHERE coalesce(flight_number, airline_code, origin_airport, destination_airport, status) IS NOT NULL
    OR coalesce(scheduled_departure_utc, scheduled_arrival_utc) IS NOT NULL
    OR coalesce(actual_departure_utc, actual_arrival_utc) IS NOT NULL
    OR delay_minutes IS NOT NULL
