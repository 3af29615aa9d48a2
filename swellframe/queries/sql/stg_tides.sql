WITH firsts AS (
    SELECT DISTINCT ON (spot_id, epoch_s) * FROM bronze_tides ORDER BY record_id
), changes AS (
    SELECT *, height_m - lag(height_m) OVER (PARTITION BY spot_id ORDER BY epoch_s) AS change
    FROM firsts
)
SELECT spot_id, make_timestamp(epoch_s * 1000000) AS datetime_utc, epoch_s AS timestamp_epoch,
       height_m AS tide_height_m, tide_type,
       -- Tide levels and their upper limits in m.
       CASE WHEN height_m < -0.5 THEN 'Maré Muito Baixa' WHEN height_m < 0 THEN 'Maré Baixa'
            WHEN height_m < 0.5 THEN 'Maré Média Baixa' WHEN height_m < 1 THEN 'Maré Média'
            WHEN height_m < 1.5 THEN 'Maré Média Alta' WHEN height_m < 2 THEN 'Maré Alta'
            ELSE 'Maré Muito Alta' END AS tide_category,
       if(height_m BETWEEN 0.2 AND 1.2, 'Favorável', 'Desfavorável') AS surf_condition,
       CASE sign(change) WHEN 1 THEN 'Enchendo' WHEN -1 THEN 'Secando' ELSE 'Estável' END AS tide_trend,
       change AS tide_change_rate_mh
FROM changes
