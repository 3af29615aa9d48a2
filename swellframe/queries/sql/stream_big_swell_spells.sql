WITH big AS (
    SELECT spot_id, epoch_s, max(height_m) AS peak,
           epoch_s - lag(epoch_s) OVER (PARTITION BY spot_id ORDER BY epoch_s) AS pause
    FROM bronze_swells
    WHERE height_m >= 1.8
    GROUP BY spot_id, epoch_s
), numbered AS (
    SELECT *, count(*) FILTER (pause >= 10800) OVER (PARTITION BY spot_id ORDER BY epoch_s) AS spell
    FROM big
)
SELECT spot_id, make_timestamp(min(epoch_s) * 1000000) AS start_utc,
       make_timestamp(max(epoch_s) * 1000000) AS end_utc, count(*) AS big_times,
       max(peak) AS peak_height_m
FROM numbered
GROUP BY spot_id, spell
