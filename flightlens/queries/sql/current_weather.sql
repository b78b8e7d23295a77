SELECT airport_icao, hour_utc, temperature_2m, wind_speed_10m, wind_gusts_10m, precipitation,
    snowfall, visibility, weather_code, cloud_cover, relative_humidity_2m
FROM station_weather
QUALIFY hour_utc = max(hour_utc) OVER (PARTITION BY airport_icao)
