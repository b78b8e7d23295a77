SELECT flight_id,
    CASE WHEN count(y_delay_min) OVER past >= 20
        THEN sum(round(y_delay_min * 6e7)) OVER past / (6e7 * count(y_delay_min) OVER past)
    END AS air_mean_delay_past
FROM labelled_flights
WINDOW past AS (
    PARTITION BY airport_iata, movement, airline_icao
    ORDER BY sched_utc NULLS LAST, flight_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
