SELECT poll_id, true AS is_valid,
    array_to_string([k FOR k IN ['arrivals', 'departures'] IF k NOT IN json_keys(doc)], ',')
        AS missing_keys,
    array_to_string(list_sort(list_distinct(
        [k FOR k IN json_keys(doc) IF k NOT IN ('arrivals', 'departures')])), ',') AS extra_keys,
    len(doc -> '$.departures[*]')::INT AS n_departures,
    len(doc -> '$.arrivals[*]')::INT AS n_arrivals,
    (SELECT count(*) FROM flatten_board e WHERE e.poll_id = d.poll_id
        AND CASE movement WHEN 'departure' THEN dep_sched_utc ELSE arr_sched_utc END IS NULL)::INT
        AS n_unscheduled
FROM board_documents d
WHERE doc IS NOT NULL
UNION ALL BY NAME
SELECT poll_id, false AS is_valid FROM board_documents WHERE doc IS NULL
