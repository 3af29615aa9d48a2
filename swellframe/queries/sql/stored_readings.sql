-- Every bronze row by its ids, its time and its series' main measure.
WITH from_feeds AS (
    SELECT 'rating' AS feed, fetch_id, record_id, 0 AS slot, spot_id, epoch_s, rating_value AS measure
    FROM bronze_rating
    UNION ALL SELECT 'surf', fetch_id, record_id, 0, spot_id, epoch_s, surf_max FROM bronze_surf
    UNION ALL SELECT 'swells', fetch_id, record_id, slot, spot_id, epoch_s, height_m FROM bronze_swells
    UNION ALL SELECT 'wind', fetch_id, record_id, 0, spot_id, epoch_s, speed FROM bronze_wind
    UNION ALL SELECT 'tides', fetch_id, record_id, 0, spot_id, epoch_s, height_m FROM bronze_tides
    UNION ALL SELECT 'sunlight', fetch_id, record_id, 0, spot_id, midnight, NULL FROM bronze_sunlight
)
SELECT feed, fetch_id, record_id, slot, spot_id, make_timestamp(epoch_s * 1000000) AS moment, measure
FROM from_feeds
UNION ALL
SELECT 'weather', NULL, record_id, 0, spot_id, make_timestamp(epoch_us(validdate)), precip_1h_mm
FROM bronze_weather
