WITH surf AS (
    SELECT DISTINCT ON (spot_id, hour_utc) *, date_trunc('hour', datetime_utc) AS hour_utc
    FROM stg_surf ORDER BY datetime_utc
), rating AS (
    SELECT DISTINCT ON (spot_id, hour_utc) *, date_trunc('hour', datetime_utc) AS hour_utc
    FROM stg_rating ORDER BY datetime_utc
), swells AS (
    SELECT DISTINCT ON (spot_id, hour_utc) *, date_trunc('hour', datetime_utc) AS hour_utc
    FROM stg_swells ORDER BY datetime_utc
), tides AS (
    SELECT DISTINCT ON (spot_id, hour_utc) *, date_trunc('hour', datetime_utc) AS hour_utc
    FROM stg_tides ORDER BY datetime_utc
), wind AS (
    SELECT DISTINCT ON (spot_id, hour_utc) *, date_trunc('hour', datetime_utc) AS hour_utc
    FROM stg_wind ORDER BY datetime_utc
), weather AS (
    SELECT DISTINCT ON (spot_id, hour_utc) *, date_trunc('hour', datetime_utc) AS hour_utc
    FROM stg_weather ORDER BY datetime_utc
)
SELECT surf.spot_id, hour_utc AS datetime_utc,
       wave_height_avg_m, wave_height_max_m, wave_height_min_m, wave_height_range_m,
       rating_score, rating_category, rating_description_pt,
       swell_1_height_m AS primary_swell_height_m, swell_1_period_s AS primary_swell_period_s,
       swell_1_direction_deg AS primary_swell_direction_deg, total_swell_power, tide_height_m,
       wind_speed_kph, wind_gust_kph, wind_direction_deg,
       weather.* EXCLUDE (spot_id, datetime_utc, hour_utc), daylight_duration_hours
FROM surf
LEFT JOIN rating USING (spot_id, hour_utc)
LEFT JOIN swells USING (spot_id, hour_utc)
LEFT JOIN tides USING (spot_id, hour_utc)
LEFT JOIN wind USING (spot_id, hour_utc)
LEFT JOIN weather USING (spot_id, hour_utc)
LEFT JOIN stg_sunlight sun ON sun.spot_id = surf.spot_id AND sun.date_local = hour_utc::DATE
