SELECT flight_id, airport_iata, movement, number_raw, airline_iata, airline_icao, aircraft_modes,
    other_airport_icao, sched_utc, ref_ts_utc, ref_hour_utc, best_utc, y_delay_min, y_bin15, y_bin30
FROM labelled_flights
