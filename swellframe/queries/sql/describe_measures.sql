WITH lists AS (
    SELECT 'rating_score' AS measure, list(rating_score::DOUBLE) AS v FROM stg_rating
    UNION ALL SELECT 'wave_height_min_m', list(wave_height_min_m) FROM stg_surf
    UNION ALL SELECT 'wave_height_max_m', list(wave_height_max_m) FROM stg_surf
    UNION ALL SELECT 'wave_height_avg_m', list(wave_height_avg_m) FROM stg_surf
    UNION ALL SELECT 'swell_1_height_m', list(swell_1_height_m) FROM stg_swells
    UNION ALL SELECT 'swell_1_period_s', list(swell_1_period_s) FROM stg_swells
    UNION ALL SELECT 'total_swell_power', list(total_swell_power) FROM stg_swells
    UNION ALL SELECT 'tide_height_m', list(tide_height_m) FROM stg_tides
    UNION ALL SELECT 'daylight_duration_hours', list(daylight_duration_hours) FROM stg_sunlight
    UNION ALL
    SELECT 'civil_twilight_duration_hours', list(civil_twilight_duration_hours) FROM stg_sunlight
)
SELECT measure, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT measure, unnest(coalesce(v, [NULL])) AS x FROM lists)
GROUP BY measure
