SELECT region_name, full_date,
       row_number() OVER (PARTITION BY region_name, full_date
                          ORDER BY round(avg_surf_quality, 6) DESC, spot_id) AS spot_rank,
       spot_id, spot_name, hours_count, avg_surf_quality,
       count(*) OVER (PARTITION BY region_name, full_date) AS spots_compared
FROM (
    SELECT spot_id, datetime_utc::DATE AS full_date, count(*) AS hours_count,
           avg(quality) AS avg_surf_quality
    FROM daytime_hours
    WHERE h <= 17
    GROUP BY ALL
) JOIN spots USING (spot_id)
WHERE region_name IS NOT NULL
QUALIFY spot_rank <= 3
