SELECT f.flight_id, f.ref_ts_utc::DATE AS ref_date,
    t.dep_cnt AS ans_traffic_dep_cnt,
    t.arr_cnt AS ans_traffic_arr_cnt,
    t.tot_cnt AS ans_traffic_tot_cnt,
    t.dep_ifr_cnt AS ans_traffic_dep_ifr_cnt,
    t.arr_ifr_cnt AS ans_traffic_arr_ifr_cnt,
    t.tot_ifr_cnt AS ans_traffic_tot_ifr_cnt,
    m.arrivals_cnt AS ans_atfm_arrivals_cnt,
    if(isnan(m.atfm_arr_delay_min_total), NULL, m.atfm_arr_delay_min_total)
        AS ans_atfm_atfm_arr_delay_min_total,
    m.arrivals_delayed_cnt AS ans_atfm_arrivals_delayed_cnt,
    m.arrivals_delayed15_cnt AS ans_atfm_arrivals_delayed15_cnt,
    if(isnan(m.atfm_arr_delay_min_per_arrival), NULL, m.atfm_arr_delay_min_per_arrival)
        AS ans_atfm_atfm_arr_delay_min_per_arrival,
    if(isnan(m.arrivals_delayed_rate), NULL, m.arrivals_delayed_rate)
        AS ans_atfm_arrivals_delayed_rate,
    if(isnan(m.arrivals_delayed15_rate), NULL, m.arrivals_delayed15_rate)
        AS ans_atfm_arrivals_delayed15_rate
FROM labelled_flights f
LEFT JOIN airports a USING (airport_iata)
LEFT JOIN (
    SELECT * FROM daily_traffic
    QUALIFY traffic_id = max(traffic_id) OVER (PARTITION BY upper(airport), stat_date)
) t ON upper(t.airport) = a.airport_icao AND t.stat_date = f.ref_ts_utc::DATE
LEFT JOIN (
    SELECT * FROM daily_atfm
    QUALIFY atfm_id = max(atfm_id) OVER (PARTITION BY upper(airport), stat_date)
) m ON upper(m.airport) = a.airport_icao AND m.stat_date = f.ref_ts_utc::DATE
