-- Each hour that has a wind or a weather reading, with the weather labels and score.
WITH winds AS (
    SELECT DISTINCT ON (spot_id, hour_utc) spot_id, date_trunc('hour', datetime_utc) AS hour_utc,
           wind_speed_kph AS kph, wind_direction_deg AS deg
    FROM stg_wind
    ORDER BY datetime_utc
), skies AS (
    SELECT DISTINCT ON (spot_id, hour_utc) spot_id, date_trunc('hour', datetime_utc) AS hour_utc,
           temperature_2m_celsius AS t, pressure_msl_hpa AS hpa, precipitation_1h_mm AS mm,
           wind_speed_10m_ms AS ms
    FROM stg_weather
    ORDER BY datetime_utc
)
SELECT *,
       -- Weather classes and their limits in km/h, degrees, °C, hPa and mm/h.
       CASE WHEN kph <= 10 THEN 'Vento Fraco' WHEN kph <= 20 THEN 'Vento Moderado'
            WHEN kph <= 35 THEN 'Vento Forte' ELSE 'Vento Muito Forte' END AS wind_category,
       CASE WHEN deg BETWEEN 0 AND 45 OR deg BETWEEN 315 AND 360 THEN 'Norte'
            WHEN deg BETWEEN 46 AND 135 THEN 'Leste' WHEN deg BETWEEN 136 AND 225 THEN 'Sul'
            ELSE 'Oeste' END AS wind_direction_category,
       CASE WHEN t < 15 THEN 'Frio' WHEN t < 20 THEN 'Fresco' WHEN t < 25 THEN 'Agradável'
            WHEN t < 30 THEN 'Quente' ELSE 'Muito Quente' END AS temperature_category,
       CASE WHEN hpa < 1010 THEN 'Pressão Baixa' WHEN hpa < 1020 THEN 'Pressão Normal'
            ELSE 'Pressão Alta' END AS pressure_category,
       CASE WHEN mm = 0 THEN 'Sem Chuva' WHEN mm < 2 THEN 'Chuva Fraca'
            WHEN mm < 10 THEN 'Chuva Moderada' ELSE 'Chuva Forte' END AS precipitation_category,
       if(deg BETWEEN 225 AND 315 AND kph BETWEEN 5 AND 15, 30, if(kph <= 10, 20, if(kph <= 20, 10, 0)))
           + if(t BETWEEN 18 AND 26, 25, if(t BETWEEN 15 AND 30, 15, 5))
           + if(hpa BETWEEN 1013 AND 1023, 25, 10)
           + if(mm = 0, 20, if(mm < 1, 10, 0)) AS weather_score
FROM winds FULL JOIN skies USING (spot_id, hour_utc)
