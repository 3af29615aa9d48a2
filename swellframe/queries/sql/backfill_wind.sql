SELECT * EXCLUDE (delivery)
FROM (
    SELECT spot_id, epoch_s, make_timestamp(epoch_s * 1000000) AS datetime_utc, speed, gust,
           direction_deg, direction_type, fetch_id, 'existing' AS origin, [0, record_id] AS delivery
    FROM bronze_wind
    UNION ALL
    SELECT spot_id, epoch_s, datetime_utc, speed, gust,
           direction_deg, direction_type, fetch_id, 'backfill', [1, fetch_id, record_pos]
    FROM landed_wind
)
QUALIFY row_number() OVER (PARTITION BY spot_id, epoch_s ORDER BY delivery) = 1
