SELECT DISTINCT ON (spot_id, validdate)
       spot_id, make_timestamp(epoch_us(validdate)) AS datetime_utc,
       t_2m_c AS temperature_2m_celsius, wind_dir_10m_d AS wind_direction_10m_deg,
       wind_speed_10m_ms, mean_wave_direction_d AS mean_wave_direction_deg, mean_wave_period_s,
       precip_1h_mm AS precipitation_1h_mm, pressure_2m_hpa AS pressure_msl_hpa,
       significant_wave_height_m
FROM bronze_weather
ORDER BY record_id
