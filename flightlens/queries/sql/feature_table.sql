-- Every column of both feature passes.
SELECT * REPLACE (
    CASE WHEN prev_delay_min_safe IS NOT NULL
        THEN least(greatest(prev_delay_min_safe, -180), 600) END AS prev_delay_min_safe,
    coalesce(route_mean_delay_past, mean_delay_min) AS route_mean_delay_past,
    coalesce(route_rate15_past, rate15) AS route_rate15_past,
    coalesce(air_mean_delay_past, mean_delay_min) AS air_mean_delay_past),
    year(ref_ts_utc)::INT AS ref_year,
    hour(sched_utc)::INT AS sched_hour_utc
FROM labelled_flights
JOIN previous_leg USING (flight_id)
JOIN weather_at_flights USING (flight_id)
JOIN hub_congestion USING (flight_id)
JOIN airline_congestion USING (flight_id)
JOIN route_history USING (flight_id)
JOIN airline_history USING (flight_id)
JOIN flight_daily_stats USING (flight_id)
JOIN hub_baselines USING (airport_iata)
