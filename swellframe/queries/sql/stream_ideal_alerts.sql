SELECT *, timezone('America/Sao_Paulo', timezone('UTC', datetime_utc))::DATE AS date_local
FROM (
    SELECT spot_id, date_trunc('hour', make_timestamp(epoch_s * 1000000)) AS datetime_utc
    FROM bronze_surf
    WHERE (surf_min + surf_max) / 2 >= 0.6
    INTERSECT
    SELECT spot_id, date_trunc('hour', make_timestamp(epoch_us(validdate)))
    FROM bronze_weather
    WHERE precip_1h_mm = 0 AND wind_speed_10m_ms <= 5
)
