SELECT d.flight_id, step_no, next_flight_id, n.number_raw AS next_number_raw, next_dep_sched_utc,
    round_even(minutes_ui * pow(6, step_no) / pow(10, step_no), 0)::INT AS added_min,
    CASE WHEN added_min >= 25 THEN 'high' WHEN added_min >= 12 THEN 'moderate' ELSE 'minor' END
        AS severity
FROM downstream_departures d
JOIN score_models USING (flight_id)
JOIN status_at_flights USING (flight_id)
JOIN flights n ON n.flight_id = d.next_flight_id
WHERE is_open AND added_min >= 5
