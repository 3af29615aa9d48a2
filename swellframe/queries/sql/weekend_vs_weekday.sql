SELECT is_weekend, count(*) AS total_hours, avg(condition_score) AS avg_score,
       avg(if(is_ideal, 100, 0)) AS ideal_percentage
FROM mart_ideal_conditions
GROUP BY ALL
