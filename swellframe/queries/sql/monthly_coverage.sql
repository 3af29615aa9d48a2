-- The exact figures that the approximate monthly coverage estimates.
SELECT 'bronze_' || feed AS table_name, coalesce(period, 'ALL') AS year_month, count(*) AS row_count,
       count(DISTINCT spot_id) AS spots, count(DISTINCT (spot_id, date_trunc('hour', moment))) AS spot_hours
FROM (SELECT *, strftime(moment, '%Y-%m') AS period FROM stored_readings WHERE feed <> 'sunlight')
GROUP BY feed, ROLLUP (period)
