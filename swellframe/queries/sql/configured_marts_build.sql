SELECT table_name, row_count, coalesce(hours, 0)::BIGINT AS hours_covered
FROM (
    SELECT 'mart_rain_surf_analysis' AS table_name, count(*) AS row_count, sum(total_hours) AS hours
    FROM mart_rain_surf_analysis
    UNION ALL
    SELECT 'mart_surf_quality_trends', count(*), sum(total_hours) FROM mart_surf_quality_trends
    UNION ALL SELECT 'mart_ideal_conditions', count(*), count(*) FROM mart_ideal_conditions
    UNION ALL SELECT 'mart_wind_analysis', count(*), sum(total_hours) FROM mart_wind_analysis
    UNION ALL SELECT 'mart_seasonal_patterns', count(*), sum(total_hours) FROM mart_seasonal_patterns
    UNION ALL SELECT 'mart_surf_alerts', count(*), count(*) FROM mart_surf_alerts
)
