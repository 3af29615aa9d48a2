SELECT *, count(*) OVER kind AS type_alerts, avg(condition_score) OVER kind AS type_avg_score
FROM (
    SELECT spot_id, datetime_utc,
           CASE WHEN surf_class = 'Excelente'
                    THEN if(condition_class = 'Ideais', 'Condições Perfeitas', 'Condições Excelentes')
                WHEN wave >= 1.8 THEN 'Ondas Grandes'
                WHEN surf_class = 'Bom' THEN 'Boas Condições' END AS alert_type,
           potential AS condition_score
    FROM rated_hours
)
WHERE alert_type IS NOT NULL
WINDOW kind AS (PARTITION BY alert_type)
