WITH measured(table_name, record_id, spot_id, micros, loaded, measure) AS (
    SELECT 'bronze_rating', record_id, spot_id, epoch_s * 1000000, epoch_us(loaded_at), rating_value
    FROM bronze_rating
    UNION ALL
    SELECT 'bronze_surf', record_id, spot_id, epoch_s * 1000000, epoch_us(loaded_at), surf_max
    FROM bronze_surf
    UNION ALL
    SELECT 'bronze_swells', record_id, spot_id, epoch_s * 1000000, epoch_us(loaded_at), height_m
    FROM bronze_swells
    UNION ALL
    SELECT 'bronze_wind', record_id, spot_id, epoch_s * 1000000, epoch_us(loaded_at), speed
    FROM bronze_wind
    UNION ALL
    SELECT 'bronze_weather', record_id, spot_id, epoch_us(validdate), epoch_us(loaded_at), significant_wave_height_m
    FROM bronze_weather
),
records AS (
    SELECT * EXCLUDE (measure), max(measure) AS highest FROM measured WHERE measure IS NOT NULL GROUP BY ALL
),
revised AS (
    SELECT *, first_value(highest) OVER latest_first - highest AS revision
    FROM records
    WINDOW latest_first AS (PARTITION BY table_name, spot_id, micros ORDER BY loaded DESC, record_id DESC)
    QUALIFY row_number() OVER latest_first > 1
)
SELECT table_name, spot_id, (micros - loaded) // 86400000000 AS lead_days, count(*) AS pair_count,
       round(avg(revision), 12) AS mean_revision, round(avg(abs(revision)), 12) AS mean_abs_revision,
       round(sqrt(avg(revision * revision)), 12) AS rms_revision
FROM revised
WHERE loaded <= micros
GROUP BY ALL
