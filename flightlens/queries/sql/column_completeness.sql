SELECT airport_iata, column_name, count(value) AS n_filled, count(*) AS n_rows,
    100 * n_filled / n_rows AS filled_pct
FROM flights UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('.*_utc')))
GROUP BY 1, 2
