-- All flight columns, normalized, with the hub-side schedule and the delay labels.
SELECT *,
    CASE WHEN movement = 'departure' THEN dep_sched_utc ELSE arr_sched_utc END AS sched_utc,
    sched_utc - INTERVAL 2 HOUR AS ref_ts_utc,
    date_trunc('hour', ref_ts_utc) AS ref_hour_utc,
    CASE WHEN movement = 'departure' THEN dep_best_utc ELSE arr_best_utc END AS best_utc,
    CASE WHEN movement = 'departure' THEN dep_delay_min ELSE arr_delay_min END AS unclipped,
    CASE WHEN unclipped IS NOT NULL THEN least(greatest(unclipped, -300), 720) END AS y_delay_min,
    coalesce(y_delay_min >= 15, false)::INT AS y_bin15,
    coalesce(y_delay_min >= 30, false)::INT AS y_bin30
FROM (
    SELECT * REPLACE (
        CASE lower(trim(movement, e' \t\r\n'))
            WHEN 'dep' THEN 'departure' WHEN 'arr' THEN 'arrival' WHEN '' THEN NULL
            ELSE lower(trim(movement, e' \t\r\n')) END AS movement,
        nullif(upper(trim(aircraft_modes, e' \t\r\n')), '') AS aircraft_modes,
        nullif(upper(trim(airline_icao, e' \t\r\n')), '') AS airline_icao,
        nullif(upper(trim(other_airport_icao, e' \t\r\n')), '') AS other_airport_icao)
    FROM flights_with_delays
)
