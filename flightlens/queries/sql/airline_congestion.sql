WITH hours AS (
    SELECT airport_iata, airline_icao, movement, date_trunc('hour', sched_utc) AS hour_utc,
        sum(count(*)) OVER (series ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)::BIGINT AS pm1h,
        sum(count(*)) OVER (series ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)::BIGINT AS pm2h
    FROM labelled_flights WHERE sched_utc IS NOT NULL GROUP BY 1, 2, 3, 4
    WINDOW series AS (PARTITION BY airport_iata, airline_icao, movement ORDER BY hour_utc)
)
SELECT f.flight_id,
    coalesce(max(pm1h) FILTER (h.movement = 'departure'), 0) AS air_departure_cnt_pm1h,
    coalesce(max(pm2h) FILTER (h.movement = 'departure'), 0) AS air_departure_cnt_pm2h,
    coalesce(max(pm1h) FILTER (h.movement = 'arrival'), 0) AS air_arrival_cnt_pm1h,
    coalesce(max(pm2h) FILTER (h.movement = 'arrival'), 0) AS air_arrival_cnt_pm2h
FROM labelled_flights f
LEFT JOIN hours h ON h.airport_iata = f.airport_iata
    AND h.airline_icao IS NOT DISTINCT FROM f.airline_icao
    AND h.hour_utc = date_trunc('hour', f.sched_utc)
GROUP BY f.flight_id
