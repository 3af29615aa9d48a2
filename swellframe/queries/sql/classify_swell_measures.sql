-- The default bands and their limits.
SELECT spot_id, datetime_utc, h AS swell_1_height_m, p AS swell_1_period_s,
       CASE WHEN h < 0.6 THEN 'Swell Pequeno' WHEN h <= 1.2 THEN 'Swell Médio'
            WHEN h <= 2.4 THEN 'Swell Grande' WHEN h > 2.4 THEN 'Swell Muito Grande' END AS height_band,
       if(p IS NULL, NULL, period_category) AS period_band,
       (p >= 10 AND h >= 0.6) IS TRUE AS is_quality_swell,
       (h >= 1.8) IS TRUE AS is_big_wave,
       (p >= 10 AND h >= 0.9) IS TRUE AS is_good_for_surf
FROM swell_lists
