SELECT airport_iata, airline_icao, date_trunc('hour', sched_utc) AS hour_utc,
    count(*) FILTER (movement = 'departure') AS n_departures,
    count(*) FILTER (movement = 'arrival') AS n_arrivals
FROM flight_labels
WHERE sched_utc IS NOT NULL
GROUP BY ALL
