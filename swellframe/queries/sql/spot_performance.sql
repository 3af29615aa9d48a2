WITH figures AS (
    SELECT spot_id, count(*) AS total_hours, avg(quality) AS avg_surf_quality,
           avg(potential) AS avg_session_potential, avg(if(is_good_surf, 100, 0)) AS pct_good_surf,
           avg(if(is_surfable_size, 100, 0)) AS pct_surfable_size,
           avg(if(is_good_wind, 100, 0)) AS pct_good_wind, avg(if(is_no_rain, 100, 0)) AS pct_no_rain
    FROM rated_hours
    GROUP BY spot_id
)
SELECT spot_id, spot_name, region_name, latitude, longitude, figures.* EXCLUDE (spot_id),
       rank() OVER (ORDER BY round(avg_surf_quality, 6) DESC) AS overall_rank,
       rank() OVER (PARTITION BY region_name ORDER BY round(avg_surf_quality, 6) DESC) AS region_rank
FROM figures LEFT JOIN spots USING (spot_id)
