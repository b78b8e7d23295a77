SELECT flight_id, airport_iata, movement, f.number_raw, sched_utc, op_status
FROM flight_labels f
LEFT JOIN (
    SELECT number_raw, flight_date, last(op_status ORDER BY fetched_at, poll_id) AS op_status
    FROM flatten_status WHERE fetched_at <= TIMESTAMP '2026-03-29 09:00' GROUP BY 1, 2
) s ON s.number_raw = f.number_raw AND s.flight_date = f.sched_utc::DATE
WHERE sched_utc BETWEEN TIMESTAMP '2026-03-29 08:00' AND TIMESTAMP '2026-03-29 15:00'
    AND coalesce(op_status, '') NOT IN ('Landed', 'Cancelled', 'Diverted')
