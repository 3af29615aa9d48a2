SELECT DISTINCT ON (spot_id, epoch_s)
       spot_id, make_timestamp(epoch_s * 1000000) AS datetime_utc,
       timezone('America/Sao_Paulo', to_timestamp(epoch_s)) AS datetime_local,
       epoch_s AS timestamp_epoch, speed AS wind_speed_kph, gust AS wind_gust_kph,
       direction_deg AS wind_direction_deg, direction_type AS wind_direction_type
FROM bronze_wind
ORDER BY record_id
