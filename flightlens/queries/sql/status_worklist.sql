SELECT *, replace(number_raw, ' ', '') AS request_number,
    row_number() OVER (ORDER BY flight_date DESC, number_raw, movement) AS poll_order
FROM (
    SELECT DISTINCT number_raw, coalesce(dep_sched_utc, arr_sched_utc)::DATE AS flight_date,
        CASE WHEN lower(trim(movement, e' \t\r\n')) IN ('dep', 'departure')
            THEN 'departure' ELSE 'arrival' END AS movement
    FROM flights_with_delays
    WHERE number_raw IS NOT NULL AND flight_date IS NOT NULL
)
