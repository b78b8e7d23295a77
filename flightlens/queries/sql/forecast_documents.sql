-- Each poll once, with its payload as JSON if that is wholly a valid array.
SELECT poll_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, airport_iata, stations,
    CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'ARRAY'
        THEN TRY_CAST(payload AS JSON) END AS doc
FROM (SELECT DISTINCT ON (poll_id) * FROM forecast_polls)
