WITH tests AS (
    SELECT tree_id, level - 1 AS level, split_features[level] AS name, split_borders[level] AS border
    FROM (SELECT *, generate_subscripts(split_features, 1) AS level FROM model_trees)
), cells AS (
    SELECT * FROM numeric_inputs UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (flight_id))))
    WHERE name IN (SELECT name FROM tests)
), leaves AS (
    SELECT f.flight_id, f.tree_id,
        sum(CASE WHEN coalesce(c.value, 0) > t.border THEN 1 << t.level ELSE 0 END)::INT AS leaf
    FROM (
        SELECT flight_id, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id
        FROM numeric_inputs
    ) f
    LEFT JOIN tests t USING (tree_id)
    LEFT JOIN cells c ON c.flight_id = f.flight_id AND c.name = t.name
    GROUP BY ALL
), outputs AS (
    SELECT flight_id, model_name, sum(coalesce(leaf_values[leaf + 1], 0)) AS total,
        CASE WHEN model_name = 'reg2_delay_ge5' THEN total ELSE 1 / (1 + exp(-total)) END AS raw,
        CASE WHEN isfinite(raw) THEN raw ELSE 0 END AS value
    FROM leaves JOIN model_trees USING (tree_id)
    GROUP BY flight_id, model_name
)
SELECT flight_id,
    max(value) FILTER (model_name = 'bin15') AS p_delay_15,
    max(value) FILTER (model_name = 'bin30') AS p_delay_30,
    (p_delay_15 >= 0.3)::INT AS pred_delay_15,
    (p_delay_30 >= 0.4)::INT AS pred_delay_30,
    max(value) FILTER (model_name = 'reg2_delay_ge5') AS minutes_pred,
    CASE WHEN pred_delay_30 = 1 THEN greatest(minutes_pred, 30)
         WHEN pred_delay_15 = 1 THEN greatest(minutes_pred, 5) ELSE 0 END AS minutes_ui
FROM outputs
GROUP BY flight_id
