WITH weather AS (SELECT *, make_timestamp(epoch_us(validdate)) AS datetime_utc FROM bronze_weather)
SELECT record_id, 'Vento Muito Forte' AS hazard, spot_id, datetime_utc,
       wind_speed_10m_ms AS measure_value
FROM weather
WHERE wind_speed_10m_ms > 12
UNION
SELECT record_id, 'Chuva Forte', spot_id, datetime_utc, precip_1h_mm
FROM weather
WHERE precip_1h_mm > 10
UNION
SELECT record_id, 'Mar Muito Agitado', spot_id, datetime_utc, significant_wave_height_m
FROM weather
WHERE significant_wave_height_m > 3
