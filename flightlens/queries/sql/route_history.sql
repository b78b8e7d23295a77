SELECT flight_id,
    CASE WHEN count(y_delay_min) OVER past >= 10
        THEN sum(round(y_delay_min * 6e7)) OVER past / (6e7 * count(y_delay_min) OVER past)
    END AS route_mean_delay_past,
    CASE WHEN count(*) OVER past >= 10 THEN sum(y_bin15) OVER past / count(*) OVER past END
        AS route_rate15_past
FROM labelled_flights
WINDOW past AS (
    PARTITION BY airport_iata, movement, airline_icao, other_airport_icao
    ORDER BY sched_utc NULLS LAST, flight_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
