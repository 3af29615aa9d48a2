SELECT season,
       round_even(round(avg(avg_surf_quality) * 1e6) / 1e5, 0) / 10 AS avg_surf_quality,
       round_even(round(avg(pct_good_surf) * 1e6) / 1e5, 0) / 10 AS pct_good_surf,
       round_even(round(avg(avg_wave_height) * 1e6) / 1e5, 0) / 10 AS avg_wave_height,
       round_even(round(max(biggest_waves) * 1e6) / 1e5, 0) / 10 AS biggest_waves,
       sum(total_sessions)::BIGINT AS total_sessions
FROM mart_seasonal_insights
GROUP BY season
