SELECT table_name, column_name, label, count(*) AS frequency,
       100 * frequency / sum(frequency) OVER (PARTITION BY table_name, column_name) AS share_pct
FROM (
    SELECT 'dim_date' AS table_name, 'season' AS column_name, season AS label FROM dim_date
    UNION ALL SELECT 'dim_date', 'surf_season', surf_season FROM dim_date
    UNION ALL SELECT 'dim_swell', 'swell_quality', swell_quality FROM dim_swell
    UNION ALL SELECT 'dim_swell', 'surf_potential', surf_potential FROM dim_swell
    UNION ALL SELECT 'dim_weather', 'weather_rating', weather_rating FROM dim_weather
    UNION ALL SELECT 'mart_session_recommendations', 'final_recommendation', final_recommendation
              FROM mart_session_recommendations
    UNION ALL SELECT 'mart_session_recommendations', 'special_alert', special_alert
              FROM mart_session_recommendations
)
GROUP BY table_name, column_name, label
