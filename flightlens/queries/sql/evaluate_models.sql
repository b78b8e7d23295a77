WITH ranked AS (
    SELECT *, sum(label) OVER down / count(*) OVER down AS precision_at,
        sum(1 - label) OVER up - sum(1 - label) OVER (PARTITION BY model_name, probability) / 2
            AS negatives_beaten
    FROM labelled_scores
    WINDOW down AS (PARTITION BY model_name ORDER BY probability DESC),
        up AS (PARTITION BY model_name ORDER BY probability)
)
SELECT model_name, count(*) AS n_flights,
    sum(label * negatives_beaten) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
    CASE WHEN min(label) = 0 THEN avg(precision_at) FILTER (label = 1) END AS pr_auc,
    NULL::DOUBLE AS mae
FROM ranked GROUP BY model_name
UNION ALL
SELECT 'reg2_delay_ge5', count(*), NULL, NULL, avg(abs(minutes_pred - y_delay_min))
FROM score_models JOIN flight_labels USING (flight_id) WHERE y_delay_min >= 5
