SELECT spot_id, datetime_utc, periodo_surfavel AS periodo, rating_description_pt,
       round(wave::DECIMAL(38, 6), 1)::DOUBLE AS wave_height_avg_m,
       round(ms::DECIMAL(38, 6), 1)::DOUBLE AS wind_speed_10m_ms, surf_class AS surf_quality
FROM daytime_hours
WHERE h <= 17 AND datetime_utc BETWEEN TIMESTAMP '2022-12-24 09:00' AND TIMESTAMP '2022-12-26 09:00'
QUALIFY row_number() OVER (PARTITION BY spot_id ORDER BY datetime_utc) <= 20
