SELECT airport_iata, count(*) AS n_flights, count(confirmed_delay_min) AS n_confirmed,
    count(y_delay_min + confirmed_delay_min) AS n_both,
    avg(y_delay_min - confirmed_delay_min) AS mean_gap_min,
    avg(abs(y_delay_min - confirmed_delay_min)) AS mean_abs_gap_min,
    count(*) FILTER ((y_delay_min >= 15)::INT + (confirmed_delay_min >= 15)::INT = 1)
        AS n_disagree_15
FROM flight_labels JOIN status_at_flights USING (flight_id)
GROUP BY airport_iata
