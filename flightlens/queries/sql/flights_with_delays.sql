-- The flights as loaded, with best times, unclipped delays and the arrival delay bucket.
SELECT *,
    coalesce(dep_runway_utc, dep_rev_utc, dep_pred_utc) AS dep_best_utc,
    coalesce(arr_runway_utc, arr_rev_utc, arr_pred_utc) AS arr_best_utc,
    date_diff('microsecond', dep_sched_utc, dep_best_utc) / 6e7 AS dep_delay_min,
    date_diff('microsecond', arr_sched_utc, arr_best_utc) / 6e7 AS arr_delay_min,
    (arr_delay_min >= 5)::INT + (arr_delay_min >= 15)::INT + (arr_delay_min >= 30)::INT
        AS arr_delay_bucket_5_15_30
FROM (
    SELECT COLUMNS(lambda c: c NOT LIKE '%_utc'), make_timestamp(epoch_us(COLUMNS('.*_utc')))
    FROM flights
)
