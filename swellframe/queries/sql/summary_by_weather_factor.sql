SELECT if(grouping(wind_effect) = 0, 'wind_effect', 'temp_comfort') AS factor,
       coalesce(wind_effect, temp_comfort) AS label,
       round_even(round(avg(avg_surf_quality) * 1e6) / 1e5, 0) / 10 AS avg_surf_quality,
       round_even(round(avg(success_rate_pct) * 1e6) / 1e5, 0) / 10 AS success_rate_pct,
       sum(total_sessions)::BIGINT AS total_sessions
FROM mart_weather_insights
GROUP BY GROUPING SETS (wind_effect, temp_comfort)
