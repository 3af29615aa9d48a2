WITH late AS (
    SELECT DISTINCT ON (spot_id, datetime_utc) *, date_trunc('hour', validdate) AS datetime_utc
    FROM weather_csv_import
    ORDER BY validdate, line_id
), covered AS (
    SELECT spot_id, date_trunc('hour', datetime_utc) AS datetime_utc FROM stg_weather
), updated AS (
    SELECT *, line_id IS NOT NULL AS refreshed,
           if(refreshed, t_2m_c, air) AS new_air, if(refreshed, precip_1h_mm, rain) AS new_rain
    FROM rated_hours
    LEFT JOIN (SELECT * FROM late ANTI JOIN covered USING (spot_id, datetime_utc))
        USING (spot_id, datetime_utc)
)
SELECT spot_id, datetime_utc, new_air AS temperature_2m_celsius, new_rain AS precipitation_1h_mm,
       quality AS surf_quality_index,
       round(least(100, coalesce(25 * wave, 0) + if(kph <= 15, 20, 5)
                        + if(new_air BETWEEN 18 AND 28, 15, 5) + if(new_rain = 0, 15, 0)
                        + if(daylight_duration_hours > 10, 10, 5)), 6) AS session_potential_score,
       (new_rain = 0) IS TRUE AS is_no_rain, refreshed
FROM updated
