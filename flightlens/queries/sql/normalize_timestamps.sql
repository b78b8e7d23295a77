SELECT request_id, parse_utc(sched_text) AS sched_utc
FROM flight_requests
