-- round(x * 1e6) / 1e5 is the six-decimal value in tenths, in which a half is exact.
SELECT time_period,
       round_even(round(avg(avg_surf_quality) * 1e6) / 1e5, 0) / 10 AS avg_surf_quality,
       round_even(round(avg(pct_good_surf) * 1e6) / 1e5, 0) / 10 AS pct_good_surf,
       round_even(round(avg(avg_wave_height) * 1e6) / 1e5, 0) / 10 AS avg_wave_height,
       sum(total_observations)::BIGINT AS total_observations
FROM mart_best_surf_times
GROUP BY time_period
