SELECT request_id, flight_id,
    CASE WHEN sched_utc IS NULL THEN 'bad time' WHEN flight_id IS NULL THEN 'unknown flight'
        ELSE 'completed flight' END AS rejection
FROM normalize_timestamps
LEFT JOIN requested_flights USING (request_id)
LEFT JOIN status_at_flights USING (flight_id)
WHERE is_open IS NOT true
