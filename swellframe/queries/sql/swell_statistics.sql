WITH measured AS (
    SELECT spot_id, min(h) AS min_height, max(h) AS max_height, avg(h) AS avg_height,
           min(p) AS min_period, max(p) AS max_period, avg(p) AS avg_period,
           if(count(DISTINCT h) > 1 AND count(DISTINCT p) > 1, corr(h, p), NULL) AS height_period_corr
    FROM swell_lists
    WHERE h IS NOT NULL AND p IS NOT NULL
    GROUP BY spot_id
), every_time AS (
    SELECT spot_id, count(*) AS readings, avg(c[1].height_m) AS avg_swell_1_height,
           avg(c[2].height_m) AS avg_swell_2_height, avg(c[3].height_m) AS avg_swell_3_height
    FROM swell_lists
    GROUP BY spot_id
)
SELECT spot_id, readings, measured.* EXCLUDE (spot_id), every_time.* EXCLUDE (spot_id, readings)
FROM every_time LEFT JOIN measured USING (spot_id)
