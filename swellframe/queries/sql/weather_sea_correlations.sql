WITH by_weather AS (
    SELECT *,
           unnest(['wind_speed_10m_ms', 'temperature_2m_celsius', 'pressure_msl_hpa',
                   'precipitation_1h_mm']) AS weather_measure,
           unnest([wind_speed_10m_ms, temperature_2m_celsius, pressure_msl_hpa, precipitation_1h_mm]) AS x
    FROM hourly_conditions
),
paired AS (
    SELECT spot_id, weather_measure, x,
           unnest(['rating_score', 'wave_height_avg_m', 'primary_swell_height_m',
                   'significant_wave_height_m', 'mean_wave_period_s']) AS sea_measure,
           unnest([rating_score, wave_height_avg_m, primary_swell_height_m,
                   significant_wave_height_m, mean_wave_period_s]) AS y
    FROM by_weather
)
SELECT spot_id, weather_measure, sea_measure, count(x + y) AS pair_count,
       if(count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1,
          round(corr(x, y), 12), NULL) AS correlation
FROM paired
GROUP BY ALL
