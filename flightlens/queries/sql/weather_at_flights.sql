-- All measures and the flags at both airports, at each flight's prediction hour.
SELECT f.flight_id, a.airport_icao AS station,
    COLUMNS(h.* EXCLUDE (airport_icao, hour_utc)) AS "wx_hub_\0",
    COLUMNS(o.* EXCLUDE (airport_icao, hour_utc)) AS "wx_other_\0",
    coalesce(h.wind_speed_10m >= 25, false)::INT AS hub_wind_strong,
    coalesce(h.wind_gusts_10m >= 40, false)::INT AS hub_gust_strong,
    coalesce(h.precipitation > 0, false)::INT AS hub_precip_any,
    coalesce(h.snowfall > 0, false)::INT AS hub_snow_any,
    coalesce(o.wind_speed_10m >= 25, false)::INT AS other_wind_strong,
    coalesce(o.wind_gusts_10m >= 40, false)::INT AS other_gust_strong,
    coalesce(o.precipitation > 0, false)::INT AS other_precip_any,
    coalesce(o.snowfall > 0, false)::INT AS other_snow_any
FROM labelled_flights f
LEFT JOIN airports a USING (airport_iata)
LEFT JOIN station_weather h ON h.airport_icao = a.airport_icao AND h.hour_utc = f.ref_hour_utc
LEFT JOIN station_weather o ON o.airport_icao = f.other_airport_icao AND o.hour_utc = f.ref_hour_utc
