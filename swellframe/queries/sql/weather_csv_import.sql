SELECT line_id, spot_id,
       try_strptime(fields[1], '%Y-%m-%dT%H:%M:%SZ') AS validdate,
       timezone('America/Sao_Paulo', timezone('UTC', validdate)) AS datetime_local,
       try_cast(fields[2] AS DOUBLE) AS t_2m_c,
       try_cast(fields[3] AS DOUBLE) AS wind_dir_10m_d,
       try_cast(fields[4] AS DOUBLE) AS wind_speed_10m_ms,
       try_cast(fields[5] AS DOUBLE) AS mean_wave_direction_d,
       try_cast(fields[6] AS DOUBLE) AS mean_wave_period_s,
       try_cast(fields[7] AS DOUBLE) AS precip_1h_mm,
       try_cast(fields[8] AS DOUBLE) AS pressure_2m_hpa,
       try_cast(fields[9] AS DOUBLE) AS significant_wave_height_m
FROM judged_weather_lines
WHERE verdict = 'valid'
