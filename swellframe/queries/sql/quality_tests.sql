WITH series AS (
    SELECT unnest(['rating', 'surf', 'swells', 'wind', 'tides', 'sunlight', 'weather']) AS feed
), general AS (
    SELECT feed, count(record_id) AS n,
           count(DISTINCT (spot_id, moment, slot)) FILTER (record_id IS NOT NULL) AS unique_times,
           count(record_id) FILTER (spot_id NOT IN (SELECT spot_id FROM spots)) AS strangers
    FROM series LEFT JOIN stored_readings USING (feed)
    GROUP BY feed
), results AS (
    SELECT feed, 'unique_time' AS test_name, n - unique_times AS rows_failed FROM general
    UNION ALL SELECT feed, 'known_spot', strangers FROM general
    UNION ALL SELECT 'surf', 'min_not_above_max', count(*) FROM bronze_surf WHERE surf_min > surf_max
    UNION ALL
    SELECT 'rating', 'rating_range', count(*) FROM bronze_rating WHERE rating_value NOT BETWEEN 0 AND 5
    UNION ALL
    SELECT 'wind', 'bearing_range', count(*) FROM bronze_wind WHERE direction_deg NOT BETWEEN 0 AND 360
    UNION ALL
    SELECT 'swells', 'bearing_range', count(*) FROM bronze_swells
    WHERE direction_deg NOT BETWEEN 0 AND 360
    UNION ALL SELECT 'weather', 'rain_not_negative', count(*) FROM bronze_weather WHERE precip_1h_mm < 0
    UNION ALL SELECT 'sunlight', 'sun_order', count(*) FROM bronze_sunlight WHERE sunrise >= sunset
)
SELECT 'bronze_' || feed AS table_name, test_name, n AS rows_checked, rows_failed,
       rows_failed = 0 AS passed
FROM results JOIN general USING (feed)
