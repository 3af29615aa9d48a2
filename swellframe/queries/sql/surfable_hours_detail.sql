SELECT spot_id, datetime_utc,
       timezone('America/Sao_Paulo', timezone('UTC', datetime_utc))::DATE AS date_br,
       periodo_surfavel, rating_score, rating_description_pt, wave_height_avg_m, wind_speed_10m_ms,
       temperature_2m_celsius, boosted AS surf_score_ajustado
FROM daytime_hours
WHERE h <= 17 AND rating_score > 0
