SELECT f.flight_id,
    row_number() OVER (PARTITION BY f.flight_id ORDER BY n.sched_utc, n.flight_id)::INT AS leg_no,
    n.flight_id AS next_flight_id, n.sched_utc AS next_sched_utc
FROM flight_labels f
JOIN flight_labels n ON n.aircraft_modes = f.aircraft_modes
    AND n.sched_utc::DATE = f.sched_utc::DATE AND n.sched_utc > f.sched_utc
QUALIFY leg_no <= 2
