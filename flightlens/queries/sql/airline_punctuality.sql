SELECT *, row_number() OVER (PARTITION BY airport_iata, month_start
    ORDER BY late15_rate, n_flights DESC, airline_icao)::INT AS punctuality_rank
FROM (
    SELECT airport_iata,
        date_trunc('month', timezone('Europe/Berlin', timezone('UTC', sched_utc)))::DATE
            AS month_start,
        airline_icao, count(*) AS n_flights,
        sum(y_bin15)::BIGINT AS n_late15, sum(y_bin30)::BIGINT AS n_late30,
        sum(round(y_delay_min * 6e7)) / (6e7 * n_flights) AS mean_delay_min,
        n_late15 / n_flights AS late15_rate
    FROM labelled_flights SEMI JOIN dedup_flights USING (flight_id)
    WHERE codeshare_status IS DISTINCT FROM 'IsCodeshared'
        AND airline_icao IS NOT NULL AND y_delay_min IS NOT NULL
    GROUP BY 1, 2, 3
)
