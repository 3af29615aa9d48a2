SELECT spot_id, hour_utc AS datetime_utc, wind_category, wind_direction_category,
       temperature_category, pressure_category, precipitation_category, weather_score
FROM air_hours
WHERE kph IS NOT NULL AND t IS NOT NULL
