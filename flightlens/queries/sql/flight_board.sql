WITH matches AS (
    SELECT f.flight_id, r.flight_id AS row_id, r.status, r.dep_best_utc AS actual_utc
    FROM flight_labels f JOIN flights_with_delays r
        ON r.number_raw = f.number_raw AND f.movement = 'departure' AND r.dep_sched_utc = f.sched_utc
    UNION ALL
    SELECT f.flight_id, r.flight_id, r.status, r.arr_best_utc
    FROM flight_labels f JOIN flights_with_delays r
        ON r.number_raw = f.number_raw AND f.movement = 'arrival' AND r.arr_sched_utc = f.sched_utc
)
SELECT f.number_raw, f.sched_utc, flight_id, airport_iata, movement, airline_iata,
    other_airport_icao, y_delay_min, y_bin15, y_bin30, wx_hub_weather_code, wx_hub_precipitation,
    actual_utc,
    coalesce(op_status, CASE
        WHEN b.status IN ('Landed', 'Cancelled', 'Diverted') THEN b.status
        WHEN b.status IN ('EnRoute', 'En Route', 'Departed', 'GateClosed') THEN 'EnRoute'
        ELSE 'Scheduled' END) AS op_status,
    etd_utc, atd_utc, eta_utc, ata_utc,
    coalesce(confirmed_delay_min,
        round(date_diff('microsecond', f.sched_utc, actual_utc) / 6e6) / 10 + 0e0)
        AS confirmed_delay_min,
    minutes_ui AS ml_minutes_ui, p_delay_15 AS ml_p_delay_15, p_delay_30 AS ml_p_delay_30,
    pred_delay_15 AS ml_pred_delay_15, pred_delay_30 AS ml_pred_delay_30, ml_cause, cause_scores
FROM feature_table f
JOIN status_at_flights USING (flight_id)
JOIN batch_predictions USING (flight_id)
LEFT JOIN (SELECT DISTINCT ON (flight_id) * FROM matches ORDER BY row_id) b USING (flight_id)
QUALIFY flight_id = min(flight_id) OVER (PARTITION BY f.number_raw, f.sched_utc)
