WITH hours AS (
    SELECT airport_iata, airline_icao, ref_hour_utc,
        count(*) FILTER (movement = 'departure') AS deps,
        count(*) FILTER (movement = 'arrival') AS arrs
    FROM labelled_flights WHERE sched_utc IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT h.airport_iata, h.airline_icao, h.ref_hour_utc, n.deps, n.arrs,
        (abs(step) <= 1)::INT AS near,
        (n.airline_icao IS NOT DISTINCT FROM h.airline_icao)::INT AS own
    FROM (SELECT *, unnest(range(-2, 3)) AS step FROM hours) h
    JOIN hours n
        ON n.airport_iata = h.airport_iata AND n.ref_hour_utc = h.ref_hour_utc + to_hours(step)
), counts AS (
    SELECT airport_iata, airline_icao, ref_hour_utc,
        sum(deps * near) AS hub_dep_cnt_pm1h, sum(arrs * near) AS hub_arr_cnt_pm1h,
        sum(deps) AS hub_dep_cnt_pm2h, sum(arrs) AS hub_arr_cnt_pm2h,
        sum(deps * own * near) AS air_departure_cnt_pm1h, sum(deps * own) AS air_departure_cnt_pm2h,
        sum(arrs * own * near) AS air_arrival_cnt_pm1h, sum(arrs * own) AS air_arrival_cnt_pm2h
    FROM pairs GROUP BY ALL
)
SELECT f.flight_id, COLUMNS('.*_cnt_pm.h')::BIGINT
FROM labelled_flights f
LEFT JOIN counts c ON c.airport_iata = f.airport_iata AND c.ref_hour_utc = f.ref_hour_utc
    AND c.airline_icao IS NOT DISTINCT FROM f.airline_icao
