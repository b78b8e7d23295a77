-- One row per poll and location of its payload.
SELECT * EXCLUDE (doc), unnest(doc -> '$[*]') -> 'hourly' AS hourly,
    (generate_subscripts(doc -> '$[*]', 1) - 1)::INT AS location_no
FROM forecast_documents
