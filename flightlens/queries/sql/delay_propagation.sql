SELECT r.flight_id, leg_no, next_flight_id, n.route, f.own_delay AS source_delay_min,
    round_even(round(f.own_delay * 6e7) * round(f.p_delay_15 * 1e4) / 1e11, 0) / 10 + 0e0
        AS propagation_estimate,
    coalesce(n.own_delay, propagation_estimate) AS resolved_delay_min,
    coalesce(n.own_source, CASE WHEN f.own_delay IS NULL THEN 'none' ELSE 'model_propagation' END)
        AS delay_source,
    CASE WHEN NOT n.is_open THEN n.op_status
         WHEN resolved_delay_min >= 30 THEN 'Major Delay'
         WHEN resolved_delay_min >= 5 THEN 'Minor Delay'
         WHEN resolved_delay_min < 0 THEN 'Early' ELSE 'On Time' END AS delay_status
FROM next_rotations r
JOIN own_delays f ON f.flight_id = r.flight_id
JOIN own_delays n ON n.flight_id = r.next_flight_id
