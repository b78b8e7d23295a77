SELECT poll_id, location_code,
    make_timestamp(TRY_CAST(doc ->> 'dt' AS BIGINT) * 1000000) AS recorded_at,
    TRY_CAST(round(TRY_CAST(doc ->> '$.main.temp' AS DECIMAL(30, 15)), 2) AS DECIMAL(5, 2))
        AS temperature_celsius,
    TRY_CAST(doc ->> '$.main.humidity' AS INT) AS humidity_pct,
    TRY_CAST(round(TRY_CAST(coalesce(doc ->> 'visibility', '0') AS DECIMAL(30, 15)) * 0.001, 2)
        AS DECIMAL(6, 2)) AS visibility_km,
    TRY_CAST(round(TRY_CAST(coalesce(doc ->> '$.wind.speed', '0') AS DECIMAL(30, 15)) * 3.6, 2)
        AS DECIMAL(6, 2)) AS wind_speed_kmh,
    doc ->> '$.weather[0].main' AS conditions,
    payload AS raw_payload,
    make_timestamp(epoch_us(fetched_at)) AS ingested_at
FROM (SELECT DISTINCT ON (poll_id) *, TRY_CAST(payload AS JSON) AS doc FROM observation_polls)
WHERE json_type(doc, '$.dt') IN ('BIGINT', 'UBIGINT')
    AND json_type(doc, '$.main') = 'OBJECT' AND json_type(doc, '$.wind') = 'OBJECT'
