SELECT monthname(datetime_utc) AS month_name, hour(datetime_utc) AS hour_of_day,
       count(*) AS pair_count, avg(rating_numeric) AS avg_provider_rating,
       avg(height_derived_rating) AS avg_height_rating,
       CASE WHEN count(DISTINCT rating_numeric) > 1 AND count(DISTINCT height_derived_rating) > 1
            THEN round(corr(rating_numeric, height_derived_rating), 12) END AS correlation
FROM source_consistency
GROUP BY month_name, hour_of_day
