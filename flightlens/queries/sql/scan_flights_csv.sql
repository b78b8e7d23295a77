SELECT * EXCLUDE (record_source)
FROM extract_records
WHERE record_source = 'csv'
