SELECT spot_id, datetime_utc,
       CASE WHEN wave >= 2 AND rating_score >= 4 THEN 'Surfista Avançado'
            WHEN wave >= 1.5 OR rating_score >= 3 THEN 'Surfista Intermediário'
            WHEN wave >= 0.8 THEN 'Surfista Iniciante' ELSE 'Aula de Surf' END AS target_surfer,
       CASE WHEN quality >= 85 AND wave >= 1.5 THEN 'Sessão Épica'
            WHEN quality >= 75 THEN 'Sessão de Performance' WHEN quality >= 65 THEN 'Sessão Fun'
            WHEN quality >= 50 THEN 'Sessão de Treino' ELSE 'Melhor Não Surfar' END AS session_type,
       CASE WHEN wave >= 2.5 THEN 'Traga prancha de ondas grandes'
            WHEN wave >= 1.5 THEN 'Prancha de performance' WHEN wave >= 1 THEN 'Prancha funboard'
            ELSE 'Longboard ou foam' END AS board_recommendation,
       CASE WHEN kph >= 25 THEN 'ALERTA: Vento forte'
            WHEN rain >= 5 THEN 'CHUVA: Considere se vale a pena'
            WHEN air <= 15 THEN 'FRIO: Leve neoprene' WHEN air >= 30 THEN 'CALOR: Hidrate-se bem'
            ELSE 'Condições normais' END AS special_alert
FROM rated_hours
