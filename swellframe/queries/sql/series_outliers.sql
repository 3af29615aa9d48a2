WITH quartiles AS (
    SELECT spot_id, datetime_utc, measure, measure_value,
           quantile_cont(measure_value, 0.25) OVER series AS q1,
           quantile_cont(measure_value, 0.75) OVER series AS q3
    FROM stg_weather
    UNPIVOT (measure_value FOR measure IN (
        temperature_2m_celsius, wind_speed_10m_ms, mean_wave_period_s, pressure_msl_hpa,
        significant_wave_height_m))
    WINDOW series AS (PARTITION BY spot_id, measure)
)
SELECT * EXCLUDE (q1, q3),
       round(q1 - 1.5 * (q3 - q1), 6) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 6) AS upper_fence,
       if(measure_value < lower_fence, 'low', 'high') AS side
FROM quartiles
WHERE measure_value NOT BETWEEN lower_fence AND upper_fence
