SELECT f.flight_id, count(p.flight_id) AS n_known,
    CASE WHEN n_known >= 10 THEN sum(round(p.y_delay_min * 6e7)) / (6e7 * n_known) END
        AS known_mean_delay,
    CASE WHEN n_known >= 10 THEN sum(p.y_bin15) / n_known END AS known_rate15
FROM labelled_flights f
LEFT JOIN labelled_flights p ON p.airport_iata = f.airport_iata
    AND p.movement IS NOT DISTINCT FROM f.movement
    AND p.airline_icao IS NOT DISTINCT FROM f.airline_icao
    AND p.other_airport_icao IS NOT DISTINCT FROM f.other_airport_icao
    AND p.flight_id <> f.flight_id AND p.y_delay_min IS NOT NULL AND p.best_utc <= f.ref_ts_utc
GROUP BY f.flight_id
