SELECT spot_id, datetime_utc, datetime_utc::DATE AS full_date, isodow(datetime_utc) >= 6 AS is_weekend,
       ['Madrugada', 'Manhã', 'Tarde', 'Noite'][hour(datetime_utc) // 6 + 1] AS period_of_day,
       wave AS wave_height, ms AS wind_speed_ms, potential AS condition_score,
       condition_class = 'Ideais' AS is_ideal
FROM rated_hours
