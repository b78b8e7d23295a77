SELECT number_raw, sched_utc, airport_iata, movement, airline_iata, destination, flight_date,
    y_delay_min AS resolved_delay_min,
    CASE WHEN y_delay_min >= 30 THEN 'Major Delay' WHEN y_delay_min >= 5 THEN 'Minor Delay'
         WHEN y_delay_min < 0 THEN 'Early' ELSE 'On Time' END AS delay_status,
    last_updated_utc
FROM sighted_flights
