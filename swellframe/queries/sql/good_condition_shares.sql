SELECT flag, count(*) AS total_hours, count(*) FILTER (is_set) AS flagged_hours,
       avg(if(is_set, 100, 0)) AS share_pct
FROM scored_hours
UNPIVOT (is_set FOR flag IN (is_good_surf, is_surfable_size, is_good_wind, is_no_rain))
GROUP BY flag
