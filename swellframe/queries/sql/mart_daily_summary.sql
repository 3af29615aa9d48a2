SELECT days.*, daylight_duration_hours
FROM (
    SELECT spot_id, timezone('America/Sao_Paulo', timezone('UTC', datetime_utc))::DATE AS date_local,
           count(*) AS hours_count, count(*) FILTER (is_good_surf) AS good_surf_hours,
           avg(wave_height_avg_m) AS avg_wave_height, max(wave_height_max_m) AS max_wave_height,
           avg(wind_speed_kph) AS avg_wind_speed, max(wind_gust_kph) AS max_wind_gust,
           min(temperature_2m_celsius) AS min_temperature, max(temperature_2m_celsius) AS max_temperature,
           round(sum(precipitation_1h_mm), 6) AS total_rain_mm, avg(surf_quality_index) AS avg_surf_quality,
           avg(session_potential_score) AS avg_session_potential,
           first(datetime_utc ORDER BY surf_quality_index DESC, datetime_utc) AS best_hour_utc
    FROM fact_surf_conditions
    GROUP BY ALL
) days
LEFT JOIN stg_sunlight USING (spot_id, date_local)
