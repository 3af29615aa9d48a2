SELECT period_of_day, count(*) AS total_hours, avg(condition_score) AS avg_score,
       max(condition_score) AS max_score, avg(if(is_ideal, 100, 0)) AS ideal_percentage
FROM mart_ideal_conditions
GROUP BY ALL
