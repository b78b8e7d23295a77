SELECT f.flight_id,
    row_number() OVER (PARTITION BY f.flight_id ORDER BY n.dep_sched_utc, n.flight_id)::INT
        AS step_no,
    n.flight_id AS next_flight_id, n.dep_sched_utc AS next_dep_sched_utc
FROM flight_labels f
JOIN flights_with_delays n ON n.airport_iata = f.airport_iata AND n.airline_iata = f.airline_iata
    AND n.dep_sched_utc > f.sched_utc AND n.dep_sched_utc < f.sched_utc + INTERVAL 3 HOUR
QUALIFY step_no <= 5
