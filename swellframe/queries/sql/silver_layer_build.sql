WITH sizes AS (
    SELECT 'stg_rating' AS table_name, count(*) AS row_count, count(DISTINCT spot_id) AS spot_count,
           7::BIGINT AS column_count, min(datetime_utc) AS first_time, max(datetime_utc) AS last_time
    FROM stg_rating
    UNION ALL
    SELECT 'stg_surf', count(*), count(DISTINCT spot_id), 12, min(datetime_utc), max(datetime_utc)
    FROM stg_surf
    UNION ALL
    SELECT 'stg_swells', count(*), count(DISTINCT spot_id), 36, min(datetime_utc), max(datetime_utc)
    FROM stg_swells
    UNION ALL
    SELECT 'stg_wind', count(*), count(DISTINCT spot_id), 8, min(datetime_utc), max(datetime_utc)
    FROM stg_wind
    UNION ALL
    SELECT 'stg_tides', count(*), count(DISTINCT spot_id), 9, min(datetime_utc), max(datetime_utc)
    FROM stg_tides
    UNION ALL
    SELECT 'stg_weather', count(*), count(DISTINCT spot_id), 10, min(datetime_utc), max(datetime_utc)
    FROM stg_weather
    UNION ALL
    SELECT 'stg_sunlight', count(*), count(DISTINCT spot_id), 18, min(date_utc), max(date_utc)
    FROM stg_sunlight
)
SELECT *, (sum(row_count) OVER ())::BIGINT AS total_records FROM sizes
