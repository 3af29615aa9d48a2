SELECT 'bronze_' || feed AS table_name, spot_id, count(*) AS row_count,
       min(moment) AS first_time, max(moment) AS last_time,
       count(DISTINCT date_trunc('hour', moment)) AS hours_present,
       date_sub('hour', date_trunc('hour', first_time), last_time) + 1 - hours_present AS hours_missing,
       max(measure) AS max_value
FROM stored_readings
WHERE feed <> 'sunlight'
GROUP BY feed, spot_id
