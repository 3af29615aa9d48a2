SELECT row_number() OVER (ORDER BY datetime_utc, spot_id) AS fact_id, spot_id, datetime_utc,
       date_key, swell_key, weather_key,
       wave_height_avg_m, wave_height_max_m, wave_height_min_m, wave_height_range_m, rating_score,
       primary_swell_height_m, primary_swell_period_s, total_swell_power, tide_height_m,
       wind_speed_kph, wind_gust_kph, temperature_2m_celsius, pressure_msl_hpa, precipitation_1h_mm,
       daylight_duration_hours, quality AS surf_quality_index, potential AS session_potential_score,
       is_good_surf, is_surfable_size, is_good_wind, is_no_rain
FROM keyed_hours
