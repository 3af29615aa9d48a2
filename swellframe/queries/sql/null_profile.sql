WITH counts AS (
    SELECT 'bronze_rating' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM bronze_rating
    UNION ALL BY NAME
    SELECT 'bronze_surf' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM bronze_surf
    UNION ALL BY NAME
    SELECT 'bronze_swells' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM bronze_swells
    UNION ALL BY NAME
    SELECT 'bronze_wind' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM bronze_wind
    UNION ALL BY NAME
    SELECT 'bronze_tides' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM bronze_tides
    UNION ALL BY NAME
    SELECT 'bronze_sunlight' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM bronze_sunlight
    UNION ALL BY NAME
    SELECT 'bronze_weather' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM bronze_weather
)
SELECT table_name, column_name, row_count, count(*) OVER whole AS column_count,
       row_count - filled AS null_count, (sum(null_count) OVER whole)::BIGINT AS table_null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
WINDOW whole AS (PARTITION BY table_name)
