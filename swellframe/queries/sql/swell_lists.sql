-- Each time's first record as a list of components, tallest first, and the tallest one's labels.
WITH components AS (
    SELECT DISTINCT spot_id, epoch_s, slot, height_m, period_s, direction_deg, swell_power, impact
    FROM bronze_swells
    QUALIFY record_id = min(record_id) OVER (PARTITION BY spot_id, epoch_s)
), lists AS (
    SELECT spot_id, epoch_s, list(components ORDER BY height_m DESC NULLS LAST, slot) AS c
    FROM components
    GROUP BY ALL
)
SELECT *, make_timestamp(epoch_s * 1000000) AS datetime_utc,
       c[1].height_m AS h, c[1].period_s AS p, c[1].direction_deg AS d,
       coalesce(list_sum([each.swell_power FOR each IN c[1:6]]), 0) AS total_swell_power,
       -- Swell classes and their limits in m, s and degrees.
       CASE WHEN h < 0.5 THEN 'Muito Pequeno' WHEN h < 1 THEN 'Pequeno' WHEN h < 1.5 THEN 'Médio'
            WHEN h < 2 THEN 'Grande' WHEN h < 3 THEN 'Muito Grande' ELSE 'Gigante'
       END AS height_category,
       CASE WHEN d BETWEEN 46 AND 135 THEN 'Leste' WHEN d BETWEEN 136 AND 225 THEN 'Sul'
            WHEN d BETWEEN 226 AND 315 THEN 'Oeste' ELSE 'Norte' END AS direction_category,
       CASE WHEN p < 8 THEN 'Período Curto' WHEN p < 12 THEN 'Período Médio'
            WHEN p < 16 THEN 'Período Longo' ELSE 'Período Muito Longo' END AS period_category,
       CASE WHEN h >= 1.5 AND p >= 10 THEN 'Swell Épico' WHEN h >= 1 AND p >= 8 THEN 'Swell Bom'
            WHEN h >= 0.5 AND p >= 6 THEN 'Swell Regular' ELSE 'Swell Fraco' END AS swell_quality,
       CASE WHEN h >= 1.2 AND p >= 9 AND direction_category = 'Sul' THEN 'Alto Potencial'
            WHEN h >= 0.8 AND p >= 7 THEN 'Médio Potencial' WHEN h >= 0.4 THEN 'Baixo Potencial'
            ELSE 'Sem Potencial' END AS surf_potential
FROM lists
