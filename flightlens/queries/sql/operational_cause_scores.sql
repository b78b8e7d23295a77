SELECT flight_id,
    least(1, 0.35 * prev_late30_safe + 0.20 * prev_late15_safe
        + 0.50 * least(prev_delay_min_safe / 45, 1)
        + CASE WHEN prev_delay_min_safe = 0 AND y_delay_min >= 15
               THEN 0.35 * least(y_delay_min / 60, 1) ELSE 0 END) AS reactionary_score,
    least(1, 0.55 * least(greatest(hub_dep_cnt_pm1h + hub_arr_cnt_pm1h - 50, 0) / 70, 1)
        + 0.35 * least(greatest(hub_dep_cnt_pm2h + hub_arr_cnt_pm2h - 90, 0) / 110, 1))
        AS congestion_score,
    least(1, 0.20 * least((air_departure_cnt_pm1h + air_arrival_cnt_pm1h) / 20, 1)
        + 0.50 * least(route_mean_delay_past / 20, 1) + 0.30 * least(air_mean_delay_past / 15, 1))
        AS airline_score,
    least(1,
        CASE WHEN route_mean_delay_past > 2
             THEN 0.60 * least(route_mean_delay_past / 25, 1) ELSE 0 END
        + CASE WHEN air_mean_delay_past > 2
               THEN 0.30 * least(air_mean_delay_past / 20, 1) ELSE 0 END
        + CASE WHEN sched_hour_utc BETWEEN 6 AND 8 THEN 0.30
               WHEN sched_hour_utc BETWEEN 13 AND 16 THEN 0.10
               WHEN sched_hour_utc BETWEEN 17 AND 20 THEN 0.20 ELSE 0 END) AS historical_score
FROM (
    SELECT flight_id,
        coalesce(COLUMNS('.*_safe|.*_past|.*_pm.h|y_delay_min|sched_hour_utc')::DOUBLE, 0)
    FROM feature_table
)
