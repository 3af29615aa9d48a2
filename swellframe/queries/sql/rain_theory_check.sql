WITH bands AS (
    SELECT 'rain_vs_dry' AS test_name, rain_category = 'Sem Chuva' AS is_dry,
           max(avg_surf_quality) AS quality, avg(avg_wind_speed) AS wind
    FROM mart_rain_analysis
    GROUP BY is_dry
), calm AS (
    SELECT DISTINCT ON (rain_wind_combo) 'calm_rain_vs_calm_dry' AS test_name,
           rain_wind_combo LIKE 'Sem%' AS is_dry, avg_surf_quality, avg_wind_speed
    FROM mart_weather_insights
    WHERE rain_wind_combo LIKE '%Vento Calmo'
    ORDER BY quality_rank, avg_wind_speed
), sides AS (
    SELECT * FROM bands UNION ALL SELECT * FROM calm
)
SELECT test_name, dry.quality AS dry_quality, wet.quality AS wet_quality,
       dry.wind AS dry_wind, wet.wind AS wet_wind,
       CASE WHEN test_name = 'rain_vs_dry'
                THEN if(round(wet.wind, 6) < round(dry.wind, 6), 'confirmed', 'partial')
            WHEN round(wet.quality, 6) >= round(0.95 * dry.quality, 6) THEN 'confirmed'
            WHEN round(wet.wind, 6) < round(dry.wind, 6) THEN 'partial'
            ELSE 'not_confirmed' END AS verdict
FROM sides dry JOIN sides wet USING (test_name)
WHERE dry.is_dry AND NOT wet.is_dry
