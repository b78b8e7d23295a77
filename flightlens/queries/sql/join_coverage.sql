SELECT airport_iata,
    (SELECT count(*) FROM flights f WHERE f.airport_iata = t.airport_iata) AS rows_in,
    count(*) AS rows_out,
    100 * sum(23 - hub_cells) / (23 * rows_out) AS hub_wx_missing_pct,
    100 * count(other_cell) / rows_out AS other_wx_present_pct,
    100 * count(traffic_cell) / rows_out AS traffic_present_pct,
    100 * count(atfm_cell) / rows_out AS atfm_present_pct
FROM (
    SELECT airport_iata, list_count([*COLUMNS('^wx_hub_')]) AS hub_cells,
        coalesce(*COLUMNS('^wx_other_')) AS other_cell,
        coalesce(*COLUMNS('^ans_traffic_')) AS traffic_cell,
        coalesce(*COLUMNS('^ans_atfm_')) AS atfm_cell
    FROM feature_table
) t
GROUP BY airport_iata
