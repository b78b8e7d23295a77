SELECT time_bucket(INTERVAL 30 MINUTE, fetched_at) AS batch_start, count(*) AS n_polls,
    count(*) FILTER (op_status = 'Landed') AS n_landed,
    count(*) FILTER (op_status = 'Cancelled') AS n_cancelled,
    count(*) FILTER (op_status = 'EnRoute') AS n_en_route,
    count(*) FILTER (op_status = 'Unknown') AS n_unknown
FROM flatten_status
GROUP BY 1
