SELECT periodo_surfavel, count(*) AS total_horas,
       round(avg(rating_score)::DECIMAL(38, 6), 2)::DOUBLE AS rating_br_medio,
       round(avg(boosted)::DECIMAL(38, 6), 2)::DOUBLE AS score_ajustado_medio,
       count(*) FILTER (rating_score >= 4) AS horas_excelente,
       count(*) FILTER (rating_score >= 3) AS horas_bom_plus,
       round((100 * horas_excelente / total_horas)::DECIMAL(38, 6), 1)::DOUBLE AS pct_excelente,
       round((100 * horas_bom_plus / total_horas)::DECIMAL(38, 6), 1)::DOUBLE AS pct_bom_plus,
       round(avg(wave)::DECIMAL(38, 6), 2)::DOUBLE AS altura_media_ondas,
       round(avg(ms)::DECIMAL(38, 6), 1)::DOUBLE AS vento_medio,
       round(avg(air)::DECIMAL(38, 6), 1)::DOUBLE AS temp_media,
       rank() OVER (ORDER BY round(avg(boosted), 6) DESC NULLS LAST) AS ranking_periodo
FROM daytime_hours
GROUP BY periodo_surfavel
