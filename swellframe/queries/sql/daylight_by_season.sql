SELECT spot_id, season, count(*) AS day_count, count(daylight_duration_hours) AS measured_days,
       avg(daylight_duration_hours) AS mean_hours, min(daylight_duration_hours) AS min_hours,
       max(daylight_duration_hours) AS max_hours
FROM stg_sunlight
GROUP BY ALL
