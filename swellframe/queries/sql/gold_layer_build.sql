SELECT 'dim_date' AS table_name, count(*) AS row_count,
       min(full_date) AS first_date, max(full_date) AS last_date,
       (SELECT count(date_key) FROM keyed_hours) AS linked_facts
FROM dim_date
UNION ALL
SELECT 'dim_swell', count(*), NULL, NULL, (SELECT count(swell_key) FROM keyed_hours) FROM dim_swell
UNION ALL
SELECT 'dim_weather', count(*), NULL, NULL, (SELECT count(weather_key) FROM keyed_hours)
FROM dim_weather
UNION ALL
SELECT 'fact_surf_conditions', count(*), min(datetime_utc)::DATE, max(datetime_utc)::DATE,
       count(date_key + swell_key + weather_key)
FROM keyed_hours
