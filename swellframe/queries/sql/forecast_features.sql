SELECT spot_id, datetime_utc, wind_speed_10m_ms, wind_direction_10m_deg, pressure_msl_hpa,
       significant_wave_height_m, mean_wave_period_s, hour(datetime_utc) AS hour_of_day,
       dayofweek(datetime_utc) AS day_of_week, month(datetime_utc) AS month_of_year,
       rating_score AS surf_rating, if(rating_score >= 3, 1, 0) AS good_surf_flag
FROM keyed_hours
WHERE date_key IS NOT NULL AND swell_key IS NOT NULL AND weather_key IS NOT NULL
