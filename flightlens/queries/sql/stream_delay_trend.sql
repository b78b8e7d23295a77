SELECT airport_iata, flight_date,
    hour(timezone('Europe/Berlin', timezone('UTC', sched_utc)))::INT AS local_hour,
    count(*) AS total_flights, count(*) FILTER (delay_status LIKE 'M% Delay') AS delayed_flights,
    round_even(1000 * delayed_flights / total_flights, 0) / 10 AS delay_rate
FROM stream_snapshots
GROUP BY 1, 2, 3
