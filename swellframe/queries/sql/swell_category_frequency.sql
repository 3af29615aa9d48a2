SELECT 'combination' AS breakdown, height_category, direction_category, period_category,
       count(*) AS frequency
FROM swell_lists
WHERE h IS NOT NULL AND p IS NOT NULL
GROUP BY height_category, direction_category, period_category
UNION ALL
SELECT 'height', height_category, 'ALL', 'ALL', count(*) FROM swell_lists GROUP BY height_category
UNION ALL
SELECT 'direction', 'ALL', direction_category, 'ALL', count(*)
FROM swell_lists
GROUP BY direction_category
