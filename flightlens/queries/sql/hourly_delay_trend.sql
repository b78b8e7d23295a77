SELECT h.airport_iata, h.flight_date, printf('%02d:00', local_hour) AS hour_label,
    count(s.number_raw) AS total_flights,
    count(*) FILTER (delay_status LIKE 'M% Delay') AS delayed_flights,
    round_even(1000 * delayed_flights / greatest(total_flights, 1), 0) / 10 AS delay_rate
FROM (SELECT airport_iata, flight_date, unnest(range(24)) AS local_hour FROM daily_summary) h
LEFT JOIN delay_snapshot s ON s.airport_iata = h.airport_iata AND s.flight_date = h.flight_date
    AND hour(timezone('Europe/Berlin', timezone('UTC', s.sched_utc))) = local_hour
GROUP BY 1, 2, 3
