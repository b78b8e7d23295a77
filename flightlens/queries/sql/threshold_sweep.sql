SELECT model_name, threshold_pct::INT AS threshold_pct,
    count(*) FILTER (label = 1 AND probability >= threshold_pct / 100) AS true_pos,
    count(*) FILTER (label = 0 AND probability >= threshold_pct / 100) AS false_pos,
    count(*) FILTER (label = 1 AND probability < threshold_pct / 100) AS false_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
    true_pos / nullif(true_pos + false_neg, 0) AS recall_rate,
    2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1
FROM (SELECT *, unnest(range(5, 100, 5)) AS threshold_pct FROM labelled_scores)
GROUP BY 1, 2
