SELECT flight_id, prev_best_utc, prev_delay_min,
    CASE WHEN prev_best_utc <= ref_ts_utc THEN prev_delay_min END AS prev_delay_min_safe,
    CASE WHEN prev_best_utc <= ref_ts_utc THEN coalesce(prev_delay_min >= 15, false)::INT END
        AS prev_late15_safe,
    CASE WHEN prev_best_utc <= ref_ts_utc THEN coalesce(prev_delay_min >= 30, false)::INT END
        AS prev_late30_safe
FROM labelled_flights
LEFT JOIN (
    SELECT flight_id, lag(best_utc) OVER tail AS prev_best_utc,
        lag(y_delay_min) OVER tail AS prev_delay_min
    FROM labelled_flights
    WHERE aircraft_modes IS NOT NULL
    WINDOW tail AS (PARTITION BY aircraft_modes ORDER BY sched_utc NULLS LAST, flight_id)
) USING (flight_id)
