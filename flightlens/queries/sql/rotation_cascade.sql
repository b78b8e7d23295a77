WITH RECURSIVE legs AS (
    SELECT * FROM rotation_legs JOIN own_delays USING (flight_id)
), walked AS (
    SELECT flight_id, aircraft_modes, rotation_date, leg_no, p_delay_15, own_source,
        own_delay AS minutes, CASE WHEN own_delay IS NOT NULL THEN 0 END AS hops
    FROM legs WHERE leg_no = 1
    UNION ALL
    SELECT l.flight_id, l.aircraft_modes, l.rotation_date, l.leg_no, l.p_delay_15, l.own_source,
        coalesce(l.own_delay, w.minutes * w.p_delay_15 * 0.6),
        CASE WHEN l.own_delay IS NOT NULL THEN 0 ELSE w.hops + 1 END
    FROM walked w JOIN legs l ON l.aircraft_modes = w.aircraft_modes
        AND l.rotation_date = w.rotation_date AND l.leg_no = w.leg_no + 1
)
SELECT flight_id, aircraft_modes, leg_no, minutes AS cascade_delay_min,
    coalesce(own_source, CASE WHEN hops > 0 THEN 'model_propagation' ELSE 'none' END)
        AS delay_source,
    hops
FROM walked
