SELECT * EXCLUDE (poll_id)
FROM flatten_status
QUALIFY row_number() OVER (
    PARTITION BY number_raw, flight_date ORDER BY fetched_at DESC, poll_id DESC) = 1
