SELECT table_name, 'stored' AS status, row_count, coalesce(hours, 0)::BIGINT AS hours_covered
FROM (
    SELECT 'mart_best_surf_times' AS table_name, count(*) AS row_count, sum(total_observations) AS hours
    FROM mart_best_surf_times
    UNION ALL SELECT 'mart_rain_analysis', count(*), sum(total_sessions) FROM mart_rain_analysis
    UNION ALL SELECT 'mart_swell_patterns', count(*), sum(total_occurrences) FROM mart_swell_patterns
    UNION ALL
    SELECT 'mart_seasonal_insights', count(*), sum(total_sessions) FROM mart_seasonal_insights
    UNION ALL
    SELECT 'mart_session_recommendations', count(*), count(*) FROM mart_session_recommendations
    UNION ALL SELECT 'mart_weather_insights', count(*), sum(total_sessions) FROM mart_weather_insights
)
