WITH lists AS (
    SELECT *, doc -> '$.departures[*]' AS deps, doc -> '$.arrivals[*]' AS arrs FROM board_documents
), items AS (
    SELECT poll_id, fetched_at, airport_iata, len(deps) AS n_departures,
        unnest(deps || arrs) AS item, generate_subscripts(deps || arrs, 1)::INT AS entry_no
    FROM lists
), sided AS (
    SELECT *,
        CASE WHEN entry_no <= n_departures THEN 'departure' ELSE 'arrival' END AS movement,
        CASE WHEN entry_no <= n_departures
            THEN item -> '$.arrival.airport' ELSE item -> '$.departure.airport' END AS far
    FROM items
)
SELECT poll_id, entry_no, fetched_at, movement, airport_iata,
    item ->> 'number' AS number_raw, item ->> 'callSign' AS call_sign, item ->> 'status' AS status,
    item ->> 'codeshareStatus' AS codeshare_status,
    TRY_CAST(item ->> 'isCargo' AS BOOLEAN) AS is_cargo,
    item ->> '$.airline.name' AS airline_name, item ->> '$.airline.iata' AS airline_iata,
    item ->> '$.airline.icao' AS airline_icao, item ->> '$.aircraft.model' AS aircraft_model,
    item ->> '$.aircraft.reg' AS aircraft_reg, item ->> '$.aircraft.modeS' AS aircraft_modes,
    far ->> 'iata' AS other_airport_iata, far ->> 'icao' AS other_airport_icao,
    far ->> 'name' AS other_airport_name, far ->> 'timeZone' AS other_airport_tz,
    parse_utc(item ->> '$.departure.scheduledTime.utc') AS dep_sched_utc,
    parse_utc(item ->> '$.departure.revisedTime.utc') AS dep_rev_utc,
    parse_utc(item ->> '$.departure.predictedTime.utc') AS dep_pred_utc,
    parse_utc(item ->> '$.departure.runwayTime.utc') AS dep_runway_utc,
    parse_utc(item ->> '$.arrival.scheduledTime.utc') AS arr_sched_utc,
    parse_utc(item ->> '$.arrival.revisedTime.utc') AS arr_rev_utc,
    parse_utc(item ->> '$.arrival.predictedTime.utc') AS arr_pred_utc,
    parse_utc(item ->> '$.arrival.runwayTime.utc') AS arr_runway_utc
FROM sided
