WITH derived AS (
    SELECT 'rating_description_pt' AS column_name, rating_description_pt AS label FROM stg_rating
    UNION ALL SELECT 'wave_size_category', wave_size_category FROM stg_surf
    UNION ALL SELECT 'primary_swell_category', primary_swell_category FROM stg_swells
    UNION ALL SELECT 'primary_swell_direction', primary_swell_direction FROM stg_swells
    UNION ALL SELECT 'tide_category', tide_category FROM stg_tides
    UNION ALL SELECT 'surf_condition', surf_condition FROM stg_tides
    UNION ALL SELECT 'tide_trend', tide_trend FROM stg_tides
    UNION ALL SELECT 'daylight_category', daylight_category FROM stg_sunlight
    UNION ALL SELECT 'surf_light_condition', surf_light_condition FROM stg_sunlight
    UNION ALL SELECT 'season', season FROM stg_sunlight
),
-- Every class that each column can take.
classes(column_name, labels) AS (
    VALUES
        ('rating_description_pt', ['Ruim', 'Ruim para Regular', 'Regular', 'Regular para Bom', 'Bom',
                                   'Muito Bom', 'Bom para Épico', 'Épico']),
        ('wave_size_category', ['Meio Metrinho', 'Meio Metro', 'Meio Metrão', 'Um Metro', '2 Conto', 'Gigante']),
        ('primary_swell_category', ['Muito Pequeno', 'Pequeno', 'Médio', 'Grande', 'Muito Grande', 'Gigante']),
        ('primary_swell_direction', ['Norte', 'Leste', 'Sul', 'Oeste']),
        ('tide_category', ['Maré Muito Baixa', 'Maré Baixa', 'Maré Média Baixa', 'Maré Média',
                           'Maré Média Alta', 'Maré Alta', 'Maré Muito Alta']),
        ('surf_condition', ['Favorável', 'Desfavorável']),
        ('tide_trend', ['Enchendo', 'Secando', 'Estável']),
        ('daylight_category', ['Dia Curto', 'Dia Normal', 'Dia Longo', 'Dia Muito Longo']),
        ('surf_light_condition', ['Bom para Surf', 'Limitado para Surf']),
        ('season', ['Verão', 'Outono', 'Inverno', 'Primavera'])
)
SELECT column_name, label, count(occurs) AS frequency,
       coalesce(100 * frequency / nullif(sum(frequency) OVER (PARTITION BY column_name), 0), 0) AS share_pct
FROM (SELECT *, true AS occurs FROM derived UNION ALL SELECT column_name, unnest(labels), NULL FROM classes)
WHERE label IS NOT NULL
GROUP BY column_name, label
