SELECT flight_id, coalesce(op_status, 'Scheduled') AS op_status,
    CASE delay_source WHEN 'confirmed' THEN confirmed_delay_min
        WHEN 'fids' THEN y_delay_min ELSE minutes_ui END AS resolved_delay_min,
    delay_source,
    CASE WHEN NOT is_open THEN op_status
         WHEN resolved_delay_min >= 30 THEN 'Major Delay'
         WHEN resolved_delay_min >= 5 THEN 'Minor Delay'
         WHEN resolved_delay_min < 0 THEN 'Early'
         WHEN op_status = 'EnRoute' THEN 'En Route' ELSE 'On Time' END AS delay_status
FROM (
    SELECT s.*, y_delay_min, minutes_ui,
        CASE WHEN confirmed_delay_min IS NOT NULL THEN 'confirmed'
             WHEN y_delay_min < 0 OR y_delay_min >= 5 THEN 'fids'
             WHEN minutes_ui >= 5 OR y_delay_min IS NULL THEN 'model'
             ELSE 'fids' END AS delay_source
    FROM flight_labels
    JOIN status_at_flights s USING (flight_id)
    JOIN batch_predictions USING (flight_id)
)
