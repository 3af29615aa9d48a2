SELECT direction_category,
       round_even(round(avg(avg_surf_quality) * 1e6) / 1e5, 0) / 10 AS avg_surf_quality,
       round_even(round(avg(success_rate_pct) * 1e6) / 1e5, 0) / 10 AS success_rate_pct,
       sum(total_occurrences)::BIGINT AS total_occurrences, sum(epic_sessions)::BIGINT AS epic_sessions
FROM mart_swell_patterns
GROUP BY direction_category
