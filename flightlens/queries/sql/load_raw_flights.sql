SELECT r.*, make_timestamp(epoch_us(received_at)) AS ingested_at
FROM extract_records r JOIN flight_extracts USING (extract_id)
WHERE record_source = 'api' OR extract_id NOT IN (SELECT extract_id FROM scan_flights_json)
