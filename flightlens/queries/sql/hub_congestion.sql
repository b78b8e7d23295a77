WITH hours AS (
    SELECT airport_iata, date_trunc('hour', sched_utc) AS hour_utc,
        count(*) FILTER (movement = 'departure') AS deps,
        count(*) FILTER (movement = 'arrival') AS arrs,
        row_number() OVER (PARTITION BY airport_iata ORDER BY hour_utc) AS place
    FROM labelled_flights WHERE sched_utc IS NOT NULL GROUP BY 1, 2
)
SELECT f.flight_id,
    (sum(n.deps) FILTER (abs(n.place - h.place) <= 1))::BIGINT AS hub_dep_cnt_pm1h,
    (sum(n.arrs) FILTER (abs(n.place - h.place) <= 1))::BIGINT AS hub_arr_cnt_pm1h,
    sum(n.deps)::BIGINT AS hub_dep_cnt_pm2h,
    sum(n.arrs)::BIGINT AS hub_arr_cnt_pm2h
FROM labelled_flights f
LEFT JOIN hours h ON h.airport_iata = f.airport_iata AND h.hour_utc = date_trunc('hour', sched_utc)
LEFT JOIN hours n ON n.airport_iata = h.airport_iata AND n.place BETWEEN h.place - 2 AND h.place + 2
GROUP BY f.flight_id
