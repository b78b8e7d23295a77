SELECT * REPLACE (
    CASE WHEN temperature_2m IS NOT NULL
        THEN least(greatest(temperature_2m, -40), 50) END AS temperature_2m,
    CASE WHEN wind_speed_10m IS NOT NULL
        THEN least(greatest(wind_speed_10m, 0), 60) END AS wind_speed_10m,
    CASE WHEN wind_gusts_10m IS NOT NULL
        THEN least(greatest(wind_gusts_10m, 0), 80) END AS wind_gusts_10m,
    CASE WHEN precipitation IS NOT NULL
        THEN least(greatest(precipitation, 0), 200) END AS precipitation,
    CASE WHEN rain IS NOT NULL
        THEN least(greatest(rain, 0), 200) END AS rain,
    CASE WHEN snowfall IS NOT NULL
        THEN least(greatest(snowfall, 0), 200) END AS snowfall,
    CASE WHEN relative_humidity_2m IS NOT NULL
        THEN least(greatest(relative_humidity_2m, 0), 100) END AS relative_humidity_2m,
    CASE WHEN cloud_cover IS NOT NULL
        THEN least(greatest(cloud_cover, 0), 100) END AS cloud_cover,
    CASE WHEN cloud_cover_low IS NOT NULL
        THEN least(greatest(cloud_cover_low, 0), 100) END AS cloud_cover_low,
    CASE WHEN cloud_cover_mid IS NOT NULL
        THEN least(greatest(cloud_cover_mid, 0), 100) END AS cloud_cover_mid,
    CASE WHEN cloud_cover_high IS NOT NULL
        THEN least(greatest(cloud_cover_high, 0), 100) END AS cloud_cover_high)
FROM training_table
WHERE COLUMNS(['movement', 'airline_iata', 'other_airport_icao', 'temperature_2m',
    'wind_speed_10m', 'precipitation', 'cloud_cover', 'surface_pressure']) IS NOT NULL
