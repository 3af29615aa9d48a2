WITH points AS (
    SELECT *,
           if(wave BETWEEN 0.5 AND 1.2, 40, 10) + if(kph <= 15, 25, 5) + if(is_no_rain, 20, 10)
               + if(air BETWEEN 20 AND 28, 15, 5) AS novice,
           (0.4 * quality + if(wave >= 1.5, 30, 15 * coalesce(wave, 0))
               + if(rating_score >= 4, 20, 4 * coalesce(rating_score, 0))
               + if(kph <= 20, 10, 0))::DECIMAL(38, 6) AS expert
    FROM rated_hours
)
SELECT session_profiles.*,
       round(quality::DECIMAL(38, 6), 1)::DOUBLE AS surf_quality,
       round(wave::DECIMAL(38, 6), 2)::DOUBLE AS wave_height,
       round(kph::DECIMAL(38, 6), 1)::DOUBLE AS wind_speed,
       round(air::DECIMAL(38, 6), 1)::DOUBLE AS temperature,
       novice::DOUBLE AS beginner_score, round(expert, 1)::DOUBLE AS advanced_score,
       CASE WHEN expert >= 80 THEN 'GO SURF NOW!' WHEN expert >= 65 THEN 'Boa Sessão'
            WHEN novice >= 70 THEN 'Perfeito para Iniciantes' WHEN novice >= 50 THEN 'Bom para Aprender'
            ELSE 'Melhor Ficar em Casa' END AS final_recommendation,
       CASE WHEN expert >= 85 OR novice >= 80 THEN 'Alta Prioridade'
            WHEN expert >= 70 OR novice >= 65 THEN 'Média Prioridade'
            ELSE 'Baixa Prioridade' END AS priority_level
FROM session_profiles JOIN points USING (spot_id, datetime_utc)
