SELECT DISTINCT ON (spot_id, epoch_s)
       spot_id, make_timestamp(epoch_s * 1000000) AS datetime_utc, epoch_s AS timestamp_epoch,
       surf_min AS wave_height_min_m, surf_max AS wave_height_max_m,
       (surf_min + surf_max) / 2 AS wave_height_avg_m, surf_max - surf_min AS wave_height_range_m,
       raw_min AS wave_height_raw_min_m, raw_max AS wave_height_raw_max_m,
       surf_plus AS has_plus_conditions, human_relation AS size_description,
       -- Wave sizes and their upper limits in m.
       CASE WHEN surf_max <= 0.6 THEN 'Meio Metrinho' WHEN surf_max < 1 THEN 'Meio Metro'
            WHEN surf_max < 1.5 THEN 'Meio Metrão' WHEN surf_max < 2 THEN 'Um Metro'
            WHEN surf_max < 5 THEN '2 Conto' ELSE 'Gigante' END AS wave_size_category
FROM bronze_surf
ORDER BY record_id
