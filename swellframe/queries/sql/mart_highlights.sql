WITH premium AS (
    SELECT * FROM mart_seasonal_insights WHERE month_rating = 'Mês Premium'
), best AS (
    SELECT * FROM mart_seasonal_insights
    WHERE NOT EXISTS (SELECT 1 FROM premium)
    ORDER BY quality_rank, month
    LIMIT 3
)
SELECT 'ideal_weather' AS list_name,
       concat_ws('|', wind_category, wind_direction_category, temperature_category,
                 pressure_category, precipitation_category) AS entry,
       avg_weather_score AS score
FROM dim_weather
WHERE is_ideal_surf_weather
UNION ALL
SELECT 'swell_to_hunt',
       concat_ws('|', height_category, direction_category, period_category, swell_quality,
                 session_classification),
       avg_surf_quality
FROM mart_swell_patterns
WHERE recommendation = 'HUNT THIS SWELL!'
UNION ALL SELECT 'premium_month', month_name, avg_surf_quality FROM premium
UNION ALL SELECT 'best_month', month_name, avg_surf_quality FROM best
