SELECT *, count(*) AS frequency
FROM (
    SELECT 'bronze' AS layer, rating_key, rating_value, NULL::VARCHAR AS rating_description_pt
    FROM bronze_rating
    UNION ALL SELECT 'silver', rating_category, rating_score, rating_description_pt FROM stg_rating
)
WHERE rating_key IS NOT NULL AND rating_value IS NOT NULL
GROUP BY ALL
