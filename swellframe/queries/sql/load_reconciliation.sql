WITH logged AS (
    SELECT DISTINCT feed, fetch_id, row_count AS logged_rows FROM ingestion_log WHERE status = 'success'
), kept AS (
    SELECT feed, fetch_id, count(DISTINCT (record_id, slot)) AS different, count(*) AS n
    FROM stored_readings
    WHERE feed <> 'weather'
    GROUP BY ALL
)
SELECT feed, fetch_id, logged_rows, coalesce(different, 0) AS stored_rows,
       coalesce(n - different, 0) AS copy_rows,
       CASE sign(stored_rows - logged_rows) WHEN 0 THEN 'match' WHEN -1 THEN 'short'
            WHEN 1 THEN 'excess' ELSE 'unlogged' END AS verdict
FROM logged FULL JOIN kept USING (feed, fetch_id)
