SELECT spot_id, list_name,
       row_number() OVER (PARTITION BY spot_id, list_name ORDER BY way * measure_value, datetime_utc)
           AS list_position,
       datetime_utc, measure_value
FROM (
    SELECT 'biggest_swell' AS list_name, -1 AS way, 10 AS size, spot_id, datetime_utc,
           swell_1_height_m AS measure_value
    FROM stg_swells
    UNION ALL SELECT 'highest_tide', -1, 10, spot_id, datetime_utc, tide_height_m FROM stg_tides
    UNION ALL SELECT 'lowest_tide', 1, 10, spot_id, datetime_utc, tide_height_m FROM stg_tides
    UNION ALL SELECT 'longest_day', -1, 5, spot_id, date_utc, daylight_duration_hours FROM stg_sunlight
    UNION ALL SELECT 'shortest_day', 1, 5, spot_id, date_utc, daylight_duration_hours FROM stg_sunlight
)
WHERE measure_value IS NOT NULL
QUALIFY list_position <= size
