WITH closest AS (
    SELECT r.request_id, f.*, coalesce(dep_sched_utc, arr_sched_utc) AS anchor
    FROM flight_requests r
    JOIN normalize_timestamps t USING (request_id)
    LEFT JOIN labelled_flights f
        ON f.number_raw = r.number_raw AND coalesce(dep_sched_utc, arr_sched_utc) IS NOT NULL
    WHERE t.sched_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.request_id
        ORDER BY abs(epoch_us(anchor) - epoch_us(t.sched_utc)), flight_id) = 1
)
SELECT request_id, flight_id,
    coalesce(op_status, CASE
        WHEN status IN ('Landed', 'Cancelled', 'Diverted') THEN status
        WHEN status IN ('EnRoute', 'En Route', 'Departed', 'GateClosed') THEN 'EnRoute'
        ELSE 'Scheduled' END) AS op_status,
    coalesce(etd_utc, dep_rev_utc) AS etd_utc, coalesce(atd_utc, dep_runway_utc) AS atd_utc,
    coalesce(eta_utc, arr_rev_utc) AS eta_utc, coalesce(ata_utc, arr_runway_utc) AS ata_utc,
    coalesce(confirmed_delay_min, CASE WHEN movement IN ('departure', 'arrival')
        THEN round(date_diff('microsecond', sched_utc, best_utc) / 6e6) / 10 + 0e0 END)
        AS confirmed_delay_min
FROM closest n
LEFT JOIN stream_latest_status s ON s.number_raw = n.number_raw AND s.flight_date = n.anchor::DATE
