WITH RECURSIVE own AS (
    SELECT flight_id, greatest(coalesce(floor(y_delay_min), 0), 0)::INT AS own_min FROM flight_labels
), reached AS (
    SELECT flight_id, own_min AS minutes, false AS offered FROM own
    UNION
    SELECT next_flight_id, round(minutes * pow(0.6, step_no))::INT AS offer, true
    FROM reached JOIN downstream_departures USING (flight_id)
    WHERE offer >= 5
)
SELECT flight_id, own_min, coalesce(max(minutes) FILTER (offered), 0) AS inherited_min,
    max(minutes) AS expected_min
FROM own JOIN reached USING (flight_id)
GROUP BY flight_id, own_min
