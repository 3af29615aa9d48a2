WITH advice AS (
    SELECT *, special_alert <> 'Condições normais' AS alerted,
           NOT alerted AND beginner_score >= 70 AS lesson,
           timezone('America/Sao_Paulo', timezone('UTC', datetime_utc))::DATE AS local_day
    FROM mart_session_recommendations
)
SELECT sun.spot_id, date_local, count(datetime_utc) AS daylight_hours,
       count(*) FILTER (alerted) AS alert_hours, count(*) FILTER (lesson) AS lesson_hours,
       first(datetime_utc ORDER BY beginner_score DESC, datetime_utc) FILTER (lesson) AS best_lesson_utc
FROM stg_sunlight sun
LEFT JOIN advice ON advice.spot_id = sun.spot_id AND local_day = date_local
    AND datetime_utc >= sunrise_utc AND datetime_utc < sunset_utc
WHERE sunrise_utc IS NOT NULL AND sunset_utc IS NOT NULL
GROUP BY sun.spot_id, date_local
