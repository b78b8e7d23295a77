-- The delay that each flight can pass on to its aircraft's later legs.
SELECT flight_id, op_status, is_open, p_delay_15,
    CASE WHEN movement = 'departure'
        THEN airport_iata || ' → ' || coalesce(other_airport_icao, '?')
        ELSE coalesce(other_airport_icao, '?') || ' → ' || airport_iata END AS route,
    CASE WHEN confirmed_delay_min IS NOT NULL THEN 'confirmed'
         WHEN y_delay_min < 0 OR y_delay_min >= 15 THEN 'fids'
         WHEN minutes_ui >= 5 THEN 'model' END AS own_source,
    CASE own_source WHEN 'confirmed' THEN confirmed_delay_min
        WHEN 'fids' THEN y_delay_min WHEN 'model' THEN minutes_ui END AS own_delay
FROM flight_labels
JOIN status_at_flights USING (flight_id)
JOIN batch_predictions USING (flight_id)
