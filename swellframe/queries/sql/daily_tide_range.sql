SELECT *, avg(range_m) OVER spot AS spot_mean_range_m, max(range_m) OVER spot AS spot_max_range_m
FROM (
    SELECT spot_id, timezone('America/Sao_Paulo', to_timestamp(timestamp_epoch))::DATE AS date_local,
           count(*) AS readings, min(tide_height_m) AS min_height_m,
           max(tide_height_m) AS max_height_m, avg(tide_height_m) AS mean_height_m,
           max_height_m - min_height_m AS range_m
    FROM stg_tides
    WHERE tide_height_m IS NOT NULL
    GROUP BY spot_id, date_local
)
WINDOW spot AS (PARTITION BY spot_id)
