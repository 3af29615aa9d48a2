-- The weather combinations of at least five hours, with their figures at six decimals.
WITH labelled AS (
    SELECT *,
           CASE WHEN rain >= 0 AND kph IS NOT NULL
                THEN if(rain = 0, 'Sem Chuva', 'Chuva') || if(kph <= 15, ' + Vento Calmo', ' + Vento Forte')
                ELSE 'Indefinido' END AS rain_wind_combo,
           CASE wind_direction_category WHEN 'Oeste' THEN 'Offshore (Ideal)'
                WHEN 'Leste' THEN 'Onshore (Ruim)' WHEN 'Sul' THEN 'Side-shore Sul'
                ELSE 'Side-shore Norte' END AS wind_effect,
           CASE WHEN air BETWEEN 22 AND 26 THEN 'Temperatura Ideal'
                WHEN air BETWEEN 18 AND 30 THEN 'Temperatura Boa'
                WHEN air < 18 THEN 'Frio' ELSE 'Muito Quente' END AS temp_comfort,
           CASE WHEN pressure_msl_hpa < 1010 THEN 'Baixa Pressão (Tempestade)'
                WHEN pressure_msl_hpa > 1020 THEN 'Alta Pressão (Estável)'
                ELSE 'Pressão Normal' END AS pressure_condition
    FROM keyed_hours
    WHERE weather_key IS NOT NULL
)
SELECT rain_wind_combo, wind_effect, temp_comfort, pressure_condition, weather_rating,
       count(*) AS n, count(*) FILTER (is_good_surf) AS n_good,
       avg(quality)::DECIMAL(38, 6) AS q, avg(potential)::DECIMAL(38, 6) AS s,
       avg(if(is_good_surf, 100, 0))::DECIMAL(38, 6) AS good, avg(kph)::DECIMAL(38, 6) AS winds,
       avg(air)::DECIMAL(38, 6) AS airs, avg(rain)::DECIMAL(38, 6) AS rains,
       max(quality)::DECIMAL(38, 6) AS best
FROM labelled
GROUP BY ALL
HAVING n >= 5
