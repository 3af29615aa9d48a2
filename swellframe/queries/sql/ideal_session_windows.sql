SELECT spot_id, min(datetime_utc) AS start_utc, max(datetime_utc) + INTERVAL 1 HOUR AS end_utc,
       count(*) AS hours_count, avg(condition_score) AS avg_score, max(wave_height) AS max_wave_height,
       first(datetime_utc ORDER BY condition_score DESC, datetime_utc) AS peak_utc
FROM (
    SELECT *,
           epoch(datetime_utc) / 3600 - row_number() OVER (PARTITION BY spot_id ORDER BY datetime_utc)
               AS run
    FROM mart_ideal_conditions
    WHERE is_ideal
)
GROUP BY spot_id, run
