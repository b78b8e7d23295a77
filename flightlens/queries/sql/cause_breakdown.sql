SELECT *, row_number() OVER (
    PARTITION BY airport_iata, flight_date ORDER BY n_flights DESC, cause)::INT AS cause_rank
FROM (
    SELECT airport_iata, flight_date,
        coalesce(nullif(ml_cause, ''), CASE
            WHEN wx_weather_code > 50 OR wx_precipitation > 0 THEN 'Weather'
            WHEN resolved_delay_min >= 30 THEN 'Reactionary' ELSE 'Congestion' END) AS cause,
        count(*) AS n_flights
    FROM delay_snapshot WHERE delay_status LIKE 'M% Delay' GROUP BY 1, 2, 3
    UNION ALL
    SELECT airport_iata, flight_date, 'No delay data', 1 FROM daily_summary WHERE delayed_flights = 0
)
