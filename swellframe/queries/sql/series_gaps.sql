WITH times AS (
    SELECT DISTINCT feed, spot_id, date_trunc('second', moment) AS gap_end FROM stored_readings
), neighbours AS (
    SELECT *, lag(gap_end) OVER (PARTITION BY feed, spot_id ORDER BY gap_end) AS gap_start,
           if(feed = 'sunlight', 86400, 3600) AS step
    FROM times
)
SELECT 'bronze_' || feed AS table_name, spot_id, gap_start, gap_end,
       date_diff('second', gap_start, gap_end) AS gap_seconds, gap_seconds // step - 1 AS missing_steps
FROM neighbours
WHERE gap_seconds > step
