SELECT * EXCLUDE (epoch_s, start_date)
FROM landed_wind
WHERE start_date = DATE '2021-08-31' AND datetime_local::DATE <= start_date + 15
