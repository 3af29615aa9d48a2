-- The rated hours with their dimension rows. An hour that lacks a reading has the last labels.
SELECT r.*, d.date_key, s.*, w.*
FROM rated_hours r
LEFT JOIN dim_date d ON d.full_date = r.datetime_utc::DATE
LEFT JOIN (
    SELECT DISTINCT ON (spot_id, hour_utc) *, date_trunc('hour', datetime_utc) AS hour_utc
    FROM swell_lists ORDER BY datetime_utc
) sea ON sea.spot_id = r.spot_id AND sea.hour_utc = r.datetime_utc
LEFT JOIN dim_swell s
    ON s.height_category = coalesce(sea.height_category, 'Gigante')
    AND s.direction_category = coalesce(sea.direction_category, 'Norte')
    AND s.period_category = coalesce(sea.period_category, 'Período Muito Longo')
    AND s.swell_quality = coalesce(sea.swell_quality, 'Swell Fraco')
    AND s.surf_potential = coalesce(sea.surf_potential, 'Sem Potencial')
LEFT JOIN air_hours sky ON sky.spot_id = r.spot_id AND sky.hour_utc = r.datetime_utc
LEFT JOIN dim_weather w
    ON w.wind_category = coalesce(sky.wind_category, 'Vento Muito Forte')
    AND w.wind_direction_category = coalesce(sky.wind_direction_category, 'Oeste')
    AND w.temperature_category = coalesce(sky.temperature_category, 'Muito Quente')
    AND w.pressure_category = coalesce(sky.pressure_category, 'Pressão Alta')
    AND w.precipitation_category = coalesce(sky.precipitation_category, 'Chuva Forte')
