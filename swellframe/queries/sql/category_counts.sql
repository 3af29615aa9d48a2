SELECT column_name, label, count(*) AS frequency,
       100 * frequency / sum(frequency) OVER (PARTITION BY column_name) AS share_pct
FROM (
    SELECT 'rating_key' AS column_name, rating_key AS label FROM bronze_rating
    UNION ALL SELECT 'human_relation', human_relation FROM bronze_surf
    UNION ALL SELECT 'direction_type', direction_type FROM bronze_wind
    UNION ALL SELECT 'tide_type', tide_type FROM bronze_tides
)
WHERE label IS NOT NULL
GROUP BY column_name, label
