-- Each flight on any board: what its first sighting says it is, and its last sighting.
WITH entries AS (
    SELECT *, CASE movement WHEN 'departure' THEN dep_sched_utc ELSE arr_sched_utc END AS sched_utc,
        date_diff('microsecond', sched_utc, CASE movement
            WHEN 'departure' THEN coalesce(dep_runway_utc, dep_rev_utc, dep_pred_utc)
            ELSE coalesce(arr_runway_utc, arr_rev_utc, arr_pred_utc) END) / 6e7 AS unclipped
    FROM flatten_board
    WHERE number_raw IS NOT NULL AND sched_utc IS NOT NULL
)
SELECT number_raw, sched_utc,
    first(airport_iata) OVER seen AS airport_iata, first(movement) OVER seen AS movement,
    first(airline_iata) OVER seen AS airline_iata,
    first(nullif(upper(trim(other_airport_icao, e' \t\r\n')), '')) OVER seen AS destination,
    timezone('Europe/Berlin', timezone('UTC', sched_utc))::DATE AS flight_date,
    CASE WHEN unclipped IS NOT NULL THEN least(greatest(unclipped, -300), 720) END AS y_delay_min,
    entries.airport_iata AS last_hub, fetched_at AS last_updated_utc
FROM entries
WINDOW seen AS (PARTITION BY number_raw, sched_utc ORDER BY fetched_at, poll_id, entry_no)
QUALIFY lead(poll_id) OVER seen IS NULL
