SELECT spot_id, datetime_utc, date_br, periodo_surfavel, rating_score, wave_height_avg_m,
       surf_score_ajustado, rating_score >= 4 AS is_excellent, isodow(date_br) >= 6 AS is_weekend
FROM surfable_hours_detail
WHERE date_br BETWEEN DATE '2022-12-24' AND DATE '2022-12-31'
