SELECT spot_id, datetime_utc, rating_score, wave_height_avg_m, wind_speed_kph,
       temperature_2m_celsius, precipitation_1h_mm,
       quality AS surf_quality_index, potential AS session_potential_score,
       is_good_surf, is_surfable_size, is_good_wind, is_no_rain
FROM rated_hours
