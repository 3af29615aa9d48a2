WITH go AS (
    SELECT *, false AS is_fallback,
           row_number() OVER (PARTITION BY spot_id ORDER BY datetime_utc DESC) AS list_position
    FROM mart_session_recommendations
    WHERE final_recommendation = 'GO SURF NOW!'
    QUALIFY list_position <= 10
), best AS (
    SELECT *, true AS is_fallback,
           row_number() OVER (PARTITION BY spot_id ORDER BY advanced_score DESC, datetime_utc DESC)
               AS list_position
    FROM mart_session_recommendations
    WHERE spot_id NOT IN (SELECT spot_id FROM go)
    QUALIFY list_position <= 5
)
SELECT spot_id, list_position, datetime_utc, is_fallback, session_type, board_recommendation,
       final_recommendation, wave_height, wind_speed, advanced_score
FROM (SELECT * FROM go UNION ALL SELECT * FROM best)
