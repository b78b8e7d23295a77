SELECT flight_id, airport_iata, movement, number_raw, sched_utc, best_utc, y_delay_min,
    CASE WHEN number_raw IS NULL OR sched_utc IS NULL THEN 1 ELSE count(*) OVER entry END
        AS n_versions
FROM flight_labels
WINDOW entry AS (PARTITION BY airport_iata, movement, number_raw, sched_utc)
QUALIFY number_raw IS NULL OR sched_utc IS NULL OR flight_id = max(flight_id) OVER entry
