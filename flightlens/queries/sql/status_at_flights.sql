-- Each flight's live status, and whether that leaves the flight open.
SELECT f.flight_id, s.* EXCLUDE (number_raw, flight_date, fetched_at),
    coalesce(op_status, '') NOT IN ('Landed', 'Cancelled', 'Diverted') AS is_open
FROM flight_labels f
LEFT JOIN stream_latest_status s ON s.number_raw = f.number_raw AND s.flight_date = f.sched_utc::DATE
