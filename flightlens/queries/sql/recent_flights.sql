SELECT airport_iata,
    row_number() OVER (PARTITION BY airport_iata ORDER BY sched_utc DESC, flight_id)::INT AS list_no,
    flight_id, number_raw, coalesce(airline_icao, nullif(airline_iata, '')) AS airline_code,
    movement,
    CASE WHEN movement = 'departure'
        THEN airport_iata || ' → ' || coalesce(other_airport_icao, '?')
        ELSE coalesce(other_airport_icao, '?') || ' → ' || airport_iata END AS route,
    sched_utc, coalesce(y_delay_min, 0) AS delay_min,
    CASE WHEN delay_min <= 0 THEN 'On-Time' WHEN delay_min <= 15 THEN 'Minor Delay'
        ELSE 'Major Delay' END AS display_status
FROM flight_labels
WHERE number_raw IS NOT NULL AND sched_utc IS NOT NULL
QUALIFY list_no <= 200
