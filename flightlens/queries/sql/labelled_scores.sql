-- Each classifier's probability and label for the flights with a known delay.
SELECT unnest(['bin15', 'bin30']) AS model_name, unnest([p_delay_15, p_delay_30]) AS probability,
    unnest([y_bin15, y_bin30]) AS label
FROM score_models JOIN flight_labels USING (flight_id)
WHERE y_delay_min IS NOT NULL
