WITH scores AS (
    SELECT flight_id, minutes_ui, unnest(range(6)) AS place,
        unnest(['Weather', 'Weather', 'Reactionary', 'Congestion', 'Airline', 'Historical'])
            AS label,
        unnest([hub_weather_score, other_weather_score, reactionary_score, congestion_score,
                airline_score, historical_score]) AS score
    FROM score_models
    JOIN weather_cause_scores USING (flight_id)
    JOIN operational_cause_scores USING (flight_id)
    WHERE minutes_ui >= 5
), effective AS (
    SELECT flight_id, place, label,
        CASE WHEN sum(score) OVER (PARTITION BY flight_id) >= 1e-9 THEN score
             WHEN minutes_ui >= 30 THEN (label = 'Reactionary')::INT
             ELSE (label = 'Congestion')::INT END AS weight
    FROM scores
), shares AS (
    SELECT flight_id, place, label, weight > max(weight) OVER flight - 1e-9 AS is_top,
        100 * weight / sum(weight) OVER flight AS exact,
        CASE WHEN abs(exact - floor(exact) - 0.5) < 1e-9
             THEN 2 * ceil(floor(exact) / 2) ELSE round(exact) END AS share
    FROM effective WINDOW flight AS (PARTITION BY flight_id)
), adjusted AS (
    SELECT flight_id, label, place = min(place) FILTER (is_top) OVER flight AS is_primary,
        share + CASE WHEN is_primary THEN 100 - sum(share) OVER flight ELSE 0 END AS pct
    FROM shares WINDOW flight AS (PARTITION BY flight_id)
)
SELECT flight_id, max(label) FILTER (is_primary) AS ml_cause,
    (sum(pct) FILTER (label = 'Weather'))::BIGINT AS weather_pct,
    (sum(pct) FILTER (label = 'Reactionary'))::BIGINT AS reactionary_pct,
    (sum(pct) FILTER (label = 'Congestion'))::BIGINT AS congestion_pct,
    (sum(pct) FILTER (label = 'Airline'))::BIGINT AS airline_pct,
    (sum(pct) FILTER (label = 'Historical'))::BIGINT AS historical_pct
FROM score_models LEFT JOIN adjusted USING (flight_id)
GROUP BY flight_id
