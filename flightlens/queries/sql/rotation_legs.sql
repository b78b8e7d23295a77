-- One flight per tail and instant, numbered within the tail's UTC day.
SELECT *, sched_utc::DATE AS rotation_date,
    row_number() OVER (PARTITION BY aircraft_modes, rotation_date ORDER BY sched_utc)::INT AS leg_no
FROM flight_labels
WHERE flight_id IN (
    SELECT min(flight_id) FROM flight_labels
    WHERE aircraft_modes IS NOT NULL AND sched_utc IS NOT NULL GROUP BY aircraft_modes, sched_utc)
