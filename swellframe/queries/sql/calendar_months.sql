-- The twelve months with their southern-hemisphere seasons, from summer to spring.
SELECT month, monthname(make_date(2021, month, 1)) AS month_name,
       ['Verão', 'Outono', 'Inverno', 'Primavera'][month % 12 // 3 + 1] AS season,
       CASE WHEN month IN (12, 1, 2, 3) THEN 'Alta Temporada'
            WHEN month IN (6, 7, 8) THEN 'Baixa Temporada' ELSE 'Média Temporada' END AS surf_season,
       if(month <= 6, 'Primeiro Semestre', 'Segundo Semestre') AS half_year,
       ['Verão - Ondas Pequenas', 'Outono - Swells Consistentes', 'Inverno - Ondas Grandes',
        'Primavera - Condições Variáveis'][month % 12 // 3 + 1] AS surf_period_description
FROM range(1, 13) AS months(month)
