-- Without predicted_at, which is the time of the run.
SELECT flight_id, number_raw, sched_utc,
    round_even(p_delay_15 * 1e4, 0) / 1e4 AS p_delay_15,
    round_even(p_delay_30 * 1e4, 0) / 1e4 AS p_delay_30,
    pred_delay_15, pred_delay_30,
    round_even(minutes_pred * 100, 0) / 100 + 0e0 AS minutes_pred,
    round_even(minutes_ui * 10, 0) / 10 AS minutes_ui,
    ml_cause,
    CASE WHEN ml_cause IS NULL THEN '{}' ELSE json_object(
        'Weather', weather_pct, 'Reactionary', reactionary_pct, 'Congestion', congestion_pct,
        'Airline', airline_pct, 'Historical', historical_pct)::VARCHAR END AS cause_scores
FROM flight_labels
JOIN score_models USING (flight_id)
JOIN attribute_cause USING (flight_id)
