SELECT spot_id, epoch_s, total_power, height_m, period_s, direction_deg, swell_power, impact,
       if(count(record_id) > 0, 'existing', 'backfill') AS origin
FROM (SELECT * FROM bronze_swells UNION ALL BY NAME SELECT * FROM landed_swells)
GROUP BY ALL
