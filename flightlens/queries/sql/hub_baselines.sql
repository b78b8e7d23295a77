SELECT airport_iata, count(*) AS n_flights,
    sum(round(y_delay_min * 6e7)) / (6e7 * count(y_delay_min)) AS mean_delay_min,
    sum(y_bin15) / count(*) AS rate15
FROM labelled_flights
GROUP BY airport_iata
