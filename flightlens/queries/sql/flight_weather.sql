SELECT flight_id, station,
    wx_hub_wind_speed_10m, wx_hub_wind_gusts_10m, wx_hub_precipitation, wx_hub_snowfall,
    wx_hub_weather_code, wx_other_wind_speed_10m, wx_other_wind_gusts_10m,
    wx_other_precipitation, wx_other_snowfall, wx_other_weather_code, hub_wind_strong,
    hub_gust_strong, hub_precip_any, hub_snow_any, other_wind_strong, other_gust_strong,
    other_precip_any, other_snow_any
FROM weather_at_flights
