WITH observed AS (
    SELECT *, row_number() OVER (ORDER BY year, month) AS place
    FROM (
        SELECT year(full_date) AS year, month(full_date) AS month, monthname(full_date) AS month_name,
               avg(condition_score) AS avg_score
        FROM mart_ideal_conditions
        GROUP BY ALL
    )
)
SELECT this.* EXCLUDE (place), earlier.avg_score AS prev_year_score,
       this.avg_score - earlier.avg_score AS year_over_year_change,
       (earlier.year = this.year - 1 AND earlier.month = this.month) IS TRUE AS is_year_apart
FROM observed this LEFT JOIN observed earlier ON earlier.place = this.place - 12
