SELECT airport_iata, * EXCLUDE (airport_iata, fetched_at)
FROM flatten_forecast
QUALIFY rank() OVER (PARTITION BY airport_iata ORDER BY fetched_at DESC, poll_id DESC) = 1
