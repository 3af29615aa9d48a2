SELECT spot_id, datetime_utc, wave_height_avg_m, wind_speed_10m_ms, precipitation_1h_mm,
       surf_class AS surf_quality, condition_class
FROM rated_hours
