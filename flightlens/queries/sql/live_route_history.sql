WITH pairs AS (
    SELECT e.airport_iata, e.entry_no, e.poll_id, round(p.y_delay_min * 6e7) AS micros, p.y_bin15,
        p.other_airport_icao IS NOT DISTINCT FROM e.other_airport_icao AS on_route
    FROM labelled_window e
    LEFT JOIN labelled_flights p ON p.airport_iata = e.airport_iata
        AND p.movement IS NOT DISTINCT FROM e.movement
        AND p.airline_icao IS NOT DISTINCT FROM e.airline_icao
        AND p.sched_utc < e.fetched_at - INTERVAL 1 HOUR
)
SELECT airport_iata, entry_no, poll_id,
    CASE WHEN count(micros) FILTER (on_route) >= 10
        THEN sum(micros) FILTER (on_route) / (6e7 * count(micros) FILTER (on_route))
    END AS route_mean_delay_past,
    CASE WHEN count(y_bin15) FILTER (on_route) >= 10
        THEN sum(y_bin15) FILTER (on_route) / count(y_bin15) FILTER (on_route)
    END AS route_rate15_past,
    CASE WHEN count(micros) >= 20 THEN sum(micros) / (6e7 * count(micros)) END AS air_mean_delay_past
FROM pairs
GROUP BY airport_iata, entry_no, poll_id
