SELECT * FROM stream_latest_status
UNION ALL BY NAME
SELECT DISTINCT number_raw, flight_date, 'Unknown' AS op_status
FROM status_worklist ANTI JOIN stream_latest_status USING (number_raw, flight_date)
