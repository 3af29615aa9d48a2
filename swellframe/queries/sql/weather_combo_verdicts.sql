SELECT rain_wind_combo, wind_effect, temp_comfort, pressure_condition, weather_rating,
       rank() OVER (ORDER BY q DESC) AS quality_rank,
       round(q, 1)::DOUBLE AS avg_surf_quality, round(good, 2)::DOUBLE AS success_rate_pct,
       CASE WHEN rain_wind_combo = 'Chuva + Vento Calmo' AND q >= 70 THEN 'Teoria Confirmada!'
            WHEN wind_effect = 'Offshore (Ideal)' AND q >= 75 THEN 'Offshore Magic'
            WHEN temp_comfort = 'Temperatura Ideal' AND q >= 70 THEN 'Conforto Total'
            WHEN good >= 3 THEN 'Combo Confiável' ELSE 'Combo Regular' END AS weather_insight,
       CASE WHEN q >= 75 AND good >= 2 THEN 'Procure Esta Condição!' WHEN q >= 65 THEN 'Condição Boa'
            WHEN q >= 55 THEN 'Condição OK' ELSE 'Evite' END AS recommendation
FROM weather_combos
