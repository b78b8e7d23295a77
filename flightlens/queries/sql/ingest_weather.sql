WITH live AS (
    SELECT * FROM flatten_forecast
    WHERE airport_iata IN (SELECT airport_iata FROM flights)
        AND poll_id IN (
            SELECT last(poll_id ORDER BY fetched_at, poll_id)
            FROM forecast_polls GROUP BY airport_iata)
)
SELECT airport_iata, 'live' AS weather_source,
    * EXCLUDE (poll_id, location_no, hour_no, airport_iata, fetched_at)
FROM live
UNION ALL
SELECT a.airport_iata, 'history', w.*
FROM airports a JOIN station_weather w USING (airport_icao)
WHERE a.airport_iata IN (SELECT airport_iata FROM flights EXCEPT SELECT airport_iata FROM live)
