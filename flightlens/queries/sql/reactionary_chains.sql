SELECT first(flight_id ORDER BY leg_no) AS root_flight_id,
    last(flight_id ORDER BY leg_no) AS last_flight_id, aircraft_modes, count(*) AS n_legs,
    first(y_delay_min ORDER BY leg_no) AS root_delay_min,
    list_sum(list(round(y_delay_min * 6e7) ORDER BY leg_no)[2:]) / 6e7 AS later_delay_min
FROM (
    SELECT *, leg_no - row_number() OVER (
        PARTITION BY aircraft_modes, rotation_date ORDER BY leg_no) AS run
    FROM rotation_legs WHERE y_bin15 = 1
)
GROUP BY aircraft_modes, rotation_date, run
HAVING n_legs >= 2
