SELECT request_id, m.*, s.* EXCLUDE (request_id, flight_id)
FROM requested_flights
JOIN score_models m USING (flight_id)
JOIN nearest_flight_status s USING (request_id)
