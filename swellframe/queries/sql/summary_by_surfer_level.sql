SELECT target_surfer, count(*) AS total_sessions,
       count(*) FILTER (final_recommendation = 'GO SURF NOW!') AS go_surf_sessions,
       count(*) FILTER (special_alert <> 'Condições normais') AS alert_sessions,
       round_even(round(avg(surf_quality) * 1e6) / 1e5, 0) / 10 AS avg_surf_quality,
       round_even(round(avg(beginner_score) * 1e6) / 1e5, 0) / 10 AS avg_beginner_score,
       round_even(round(avg(advanced_score) * 1e6) / 1e5, 0) / 10 AS avg_advanced_score,
       round_even(round(avg(wave_height) * 1e6) / 1e5, 0) / 10 AS avg_wave_height
FROM mart_session_recommendations
GROUP BY target_surfer
