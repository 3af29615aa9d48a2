SELECT DISTINCT ON (spot_id, datetime_utc) spot_id, datetime_utc, tide_type, height_m, fetch_id
FROM flatten_hourly_feeds
WHERE feed = 'tides'
ORDER BY fetch_id, record_pos
