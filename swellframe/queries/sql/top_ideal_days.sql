SELECT spot_id,
       row_number() OVER (PARTITION BY spot_id ORDER BY round(avg(condition_score), 6) DESC, full_date)
           AS day_rank,
       full_date, count(*) AS hours_count, avg(condition_score) AS avg_score,
       avg(wave_height) AS avg_waves, avg(wind_speed_ms) AS avg_wind
FROM mart_ideal_conditions
WHERE is_ideal
GROUP BY spot_id, full_date
QUALIFY day_rank <= 10
