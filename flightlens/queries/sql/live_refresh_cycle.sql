WITH status_then AS (
    SELECT f.number_raw, f.sched_utc, s.op_status, s.confirmed_delay_min
    FROM sighted_flights f JOIN flatten_status s ON s.number_raw = f.number_raw
        AND s.flight_date = f.sched_utc::DATE AND s.fetched_at <= f.last_updated_utc
    QUALIFY row_number() OVER (
        PARTITION BY f.number_raw, f.sched_utc ORDER BY s.fetched_at DESC, s.poll_id DESC) = 1
), horizons AS (
    SELECT last_hub, last_updated_utc, last(poll_id ORDER BY fetched_at, poll_id) AS poll_id
    FROM (SELECT DISTINCT last_hub, last_updated_utc FROM sighted_flights)
    JOIN (SELECT DISTINCT airport_iata, fetched_at, poll_id FROM flatten_forecast)
        ON airport_iata = last_hub AND fetched_at <= last_updated_utc
    GROUP BY 1, 2
), known AS (
    SELECT f.*, coalesce(op_status, 'Scheduled') AS op_status, confirmed_delay_min,
        weather_code, precipitation, p.* EXCLUDE (number_raw, sched_utc),
        CASE WHEN confirmed_delay_min IS NOT NULL THEN 'confirmed'
             WHEN y_delay_min < 0 OR y_delay_min >= 5 OR minutes_ui IS NULL THEN 'fids'
             WHEN minutes_ui >= 5 OR y_delay_min IS NULL THEN 'model'
             ELSE 'fids' END AS delay_source
    FROM sighted_flights f
    LEFT JOIN status_then USING (number_raw, sched_utc)
    LEFT JOIN (
        SELECT DISTINCT ON (number_raw, sched_utc) * FROM batch_predictions ORDER BY flight_id DESC
    ) p USING (number_raw, sched_utc)
    LEFT JOIN horizons h USING (last_hub, last_updated_utc)
    LEFT JOIN (
        SELECT DISTINCT ON (poll_id, hour_utc) * FROM flatten_forecast
        WHERE location_no = 0 ORDER BY hour_no DESC
    ) w ON w.poll_id = h.poll_id AND w.hour_utc = date_trunc('hour', f.sched_utc) - INTERVAL 2 HOUR
)
SELECT number_raw, sched_utc, airport_iata, movement, airline_iata, destination, flight_date,
    CASE delay_source WHEN 'confirmed' THEN confirmed_delay_min
        WHEN 'fids' THEN y_delay_min ELSE minutes_ui END AS resolved_delay_min,
    delay_source,
    CASE WHEN op_status IN ('Landed', 'Cancelled', 'Diverted') THEN op_status
         WHEN resolved_delay_min >= 30 THEN 'Major Delay'
         WHEN resolved_delay_min >= 5 THEN 'Minor Delay'
         WHEN resolved_delay_min < 0 THEN 'Early'
         WHEN op_status = 'EnRoute' THEN 'En Route' ELSE 'On Time' END AS delay_status,
    op_status, ml_cause, cause_scores, weather_code AS wx_weather_code,
    precipitation AS wx_precipitation, p_delay_15 AS ml_p_delay_15, p_delay_30 AS ml_p_delay_30,
    last_updated_utc
FROM known
