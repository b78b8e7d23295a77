-- Without last_updated_utc, which is the time of the run.
SELECT airport_iata, flight_date, count(*) AS total_flights,
    count(*) FILTER (delay_status LIKE 'M% Delay') AS delayed_flights
FROM delay_snapshot
GROUP BY 1, 2
