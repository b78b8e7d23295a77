WITH kept AS (
    SELECT * FROM flight_labels WHERE number_raw IS NOT NULL AND sched_utc IS NOT NULL
    QUALIFY flight_id = max(flight_id) OVER (PARTITION BY number_raw, sched_utc)
), incoming AS (
    SELECT * FROM labelled_window WHERE number_raw IS NOT NULL AND sched_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY number_raw, sched_utc
        ORDER BY fetched_at DESC, poll_id DESC, entry_no DESC) = 1
)
SELECT number_raw, sched_utc,
    if(s.flight_id IS NULL, i.airport_iata, s.airport_iata) AS airport_iata,
    if(s.flight_id IS NULL, i.movement, s.movement) AS movement,
    if(s.flight_id IS NULL, i.airline_iata, s.airline_iata) AS airline_iata,
    if(s.flight_id IS NULL, i.other_airport_icao, s.other_airport_icao) AS destination,
    timezone('Europe/Berlin', timezone('UTC', sched_utc))::DATE AS flight_date,
    if(i.poll_id IS NULL, s.y_delay_min, i.y_delay_min) AS resolved_delay_min,
    CASE WHEN resolved_delay_min >= 30 THEN 'Major Delay'
         WHEN resolved_delay_min >= 5 THEN 'Minor Delay'
         WHEN resolved_delay_min < 0 THEN 'Early' ELSE 'On Time' END AS delay_status,
    i.poll_id IS NOT NULL AS in_live_window
FROM kept s FULL JOIN incoming i USING (number_raw, sched_utc)
