SELECT line_id, spot_id, file_name, line_number, verdict AS reason, line_text
FROM judged_weather_lines
WHERE verdict NOT IN ('valid', 'skipped')
