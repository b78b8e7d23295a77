-- The records of both forms of every extract, told apart by record_source.
WITH lines AS (
    SELECT extract_id, row_number() OVER (PARTITION BY extract_id ORDER BY line_no) - 1 AS record_no,
        [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
         FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (
        SELECT extract_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS parts FROM flight_extracts)
    )
    WHERE line <> '' OR line_no = 1
), elements AS (
    SELECT extract_id, unnest(items) AS item, generate_subscripts(items, 1) AS record_no
    FROM (
        SELECT extract_id, TRY_CAST(api_payload AS JSON) AS doc,
            CASE json_type(doc) WHEN 'ARRAY' THEN doc -> '$[*]' WHEN 'OBJECT' THEN [doc] END AS items
        FROM flight_extracts
    )
), cells AS (
    SELECT l.extract_id, l.record_no, 'csv' AS record_source, unnest(h.fields) AS name,
        generate_subscripts(h.fields, 1) AS place, nullif(unnest(l.fields), '') AS value
    FROM lines l JOIN lines h ON h.extract_id = l.extract_id AND h.record_no = 0 AND l.record_no > 0
    UNION ALL
    SELECT extract_id, record_no, 'api', unnest(names), generate_subscripts(names, 1),
        unnest(item ->> '$.*')
    FROM (SELECT *, list_append(json_keys(item), '') AS names FROM elements)
), texts AS (
    SELECT extract_id, record_no::INT AS record_no, record_source,
        first(value ORDER BY place) FILTER (lower(name) IN (
            'flight_number', 'flight_no')) AS flight_number,
        first(value ORDER BY place) FILTER (lower(name) IN (
            'airline_code', 'airline')) AS airline_code,
        first(value ORDER BY place) FILTER (lower(name) IN (
            'origin_airport', 'origin', 'departure_airport')) AS origin_airport,
        first(value ORDER BY place) FILTER (lower(name) IN (
            'destination_airport', 'destination', 'arrival_airport')) AS destination_airport,
        first(value ORDER BY place) FILTER (lower(name) IN (
            'scheduled_departure_utc', 'scheduled_departure')) AS scheduled_departure_utc,
        first(value ORDER BY place) FILTER (lower(name) IN (
            'scheduled_arrival_utc', 'scheduled_arrival')) AS scheduled_arrival_utc,
        first(value ORDER BY place) FILTER (lower(name) IN (
            'actual_departure_utc', 'actual_departure')) AS actual_departure_utc,
        first(value ORDER BY place) FILTER (lower(name) IN (
            'actual_arrival_utc', 'actual_arrival')) AS actual_arrival_utc,
        first(value ORDER BY place) FILTER (lower(name) IN (
            'status')) AS status,
        first(value ORDER BY place) FILTER (lower(name) IN (
            'delay_minutes', 'delay')) AS delay_minutes
    FROM cells GROUP BY 1, 2, 3
)
SELECT * REPLACE (
    parse_utc(scheduled_departure_utc) AS scheduled_departure_utc,
    parse_utc(scheduled_arrival_utc) AS scheduled_arrival_utc,
    parse_utc(actual_departure_utc) AS actual_departure_utc,
    parse_utc(actual_arrival_utc) AS actual_arrival_utc,
    CASE WHEN regexp_full_match(delay_minutes, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(TRY_CAST(delay_minutes AS DOUBLE))
        THEN TRY_CAST(delay_minutes AS DOUBLE) END AS delay_minutes)
FROM texts
