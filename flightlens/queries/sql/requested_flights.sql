-- The requests that name a flight, each with the first such flight.
SELECT request_id, min(flight_id) AS flight_id
FROM flight_requests
JOIN normalize_timestamps USING (request_id)
JOIN flight_labels USING (number_raw, sched_utc)
GROUP BY request_id
