-- Without last_updated_utc, which is the time of the run.
SELECT f.number_raw, f.sched_utc, airport_iata, movement, airline_iata,
    other_airport_icao AS destination,
    timezone('Europe/Berlin', timezone('UTC', f.sched_utc))::DATE AS flight_date,
    resolved_delay_min, delay_source, delay_status, op_status, ml_cause, cause_scores,
    wx_hub_weather_code AS wx_weather_code, wx_hub_precipitation AS wx_precipitation,
    p_delay_15 AS ml_p_delay_15, p_delay_30 AS ml_p_delay_30
FROM feature_table f
JOIN resolve_delay USING (flight_id)
JOIN batch_predictions USING (flight_id)
WHERE f.number_raw IS NOT NULL AND f.sched_utc IS NOT NULL
QUALIFY flight_id = max(flight_id) OVER (PARTITION BY f.number_raw, f.sched_utc)
