SELECT DISTINCT n AS component_rows, count(*) OVER (PARTITION BY n) AS timestamp_count,
       min(n) OVER () AS min_rows, max(n) OVER () AS max_rows, avg(n) OVER () AS mean_rows
FROM (SELECT count(*) AS n FROM bronze_swells GROUP BY spot_id, epoch_s)
