SELECT spot_id, spot_name, region_name, record_id, make_timestamp(epoch_us(w.validdate)) AS validdate,
       t_2m_c, wind_speed_10m_ms, precip_1h_mm, significant_wave_height_m
FROM bronze_weather w LEFT JOIN spots USING (spot_id)
QUALIFY row_number() OVER (PARTITION BY spot_id ORDER BY w.validdate DESC, record_id) = 1
