SELECT airport_icao, hour_utc,
    * EXCLUDE (airport_icao, hour_utc, location_no, hour_no, airport_iata)
FROM flatten_forecast
WHERE airport_icao IS NOT NULL AND hour_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY airport_icao, hour_utc
    ORDER BY fetched_at DESC, poll_id DESC, location_no DESC, hour_no DESC) = 1
