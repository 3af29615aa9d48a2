-- The default bands and their limits.
SELECT spot_id, datetime_utc,
       CASE WHEN t < 18 THEN 'Frio' WHEN t <= 24 THEN 'Ameno' WHEN t <= 30 THEN 'Quente'
            WHEN t > 30 THEN 'Muito Quente' END AS temperature_band,
       CASE WHEN w <= 3 THEN 'Vento Calmo' WHEN w <= 7 THEN 'Vento Moderado'
            WHEN w <= 12 THEN 'Vento Forte' WHEN w > 12 THEN 'Vento Muito Forte' END AS wind_band,
       CASE WHEN r < 0.1 THEN 'Sem Chuva' WHEN r <= 2 THEN 'Chuva Fraca'
            WHEN r <= 10 THEN 'Chuva Moderada' WHEN r > 10 THEN 'Chuva Forte' END AS rain_band,
       CASE WHEN hpa < 1000 THEN 'Baixa Pressão' WHEN hpa <= 1020 THEN 'Pressão Normal'
            WHEN hpa > 1020 THEN 'Alta Pressão' END AS pressure_band,
       CASE WHEN h < 0.5 THEN 'Mar Calmo' WHEN h <= 1.5 THEN 'Mar Moderado'
            WHEN h <= 3 THEN 'Mar Agitado' WHEN h > 3 THEN 'Mar Muito Agitado' END AS sea_band,
       CASE WHEN p < 5 THEN 'Período Curto' WHEN p <= 10 THEN 'Período Médio'
            WHEN p > 10 THEN 'Período Longo' END AS period_band,
       (w > 10) IS TRUE AS is_windy
FROM (
    SELECT *, temperature_2m_celsius AS t, wind_speed_10m_ms AS w, precipitation_1h_mm AS r,
           pressure_msl_hpa AS hpa, significant_wave_height_m AS h, mean_wave_period_s AS p
    FROM stg_weather
)
