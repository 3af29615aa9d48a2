WITH ratings AS (
    SELECT DISTINCT ON (spot_id, hour_utc) spot_id, date_trunc('hour', datetime_utc) AS hour_utc,
           rating_category AS rating_key,
           translate(rating_category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_', 'abcdefghijklmnopqrstuvwxyz ')
               AS words
    FROM stg_rating
    ORDER BY datetime_utc
), seas AS (
    SELECT DISTINCT ON (spot_id, hour_utc) spot_id, date_trunc('hour', datetime_utc) AS hour_utc,
           significant_wave_height_m AS h
    FROM stg_weather
    ORDER BY datetime_utc
)
SELECT spot_id, hour_utc AS datetime_utc, rating_key, h AS significant_wave_height_m,
       -- Rating words and their step on the common scale.
       MAP {
           'very poor': 1, 'poor': 1, 'poor to fair': 2, 'fair': 2, 'fair to good': 3, 'good': 3,
           'good to excellent': 4, 'excellent': 4, 'very good': 4, 'good to epic': 4, 'epic': 4
       }[words] AS rating_numeric,
       1 + (h >= 0.5)::INTEGER + (h >= 1)::INTEGER + (h >= 1.8)::INTEGER AS height_derived_rating,
       abs(rating_numeric - height_derived_rating) AS rating_deviation,
       CASE rating_deviation WHEN 3 THEN 'Alta Discrepância' WHEN 2 THEN 'Moderada Discrepância'
            ELSE 'Consistente' END AS consistency_level
FROM ratings JOIN seas USING (spot_id, hour_utc)
WHERE rating_deviation IS NOT NULL
