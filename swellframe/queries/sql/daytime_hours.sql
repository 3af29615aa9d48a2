-- The rated hours from 06:00 to 18:59 UTC, with their period and its boost.
SELECT *, hour(datetime_utc) AS h,
       CASE WHEN h < 10 THEN 'Dawn Patrol' WHEN h < 13 THEN 'Manhã' ELSE 'Tarde' END AS periodo_surfavel,
       rating_score * CASE WHEN h < 10 THEN 1.1 WHEN h < 13 THEN 1.05 ELSE 1 END::DOUBLE AS boosted
FROM rated_hours
WHERE hour(datetime_utc) BETWEEN 6 AND 18
