SELECT fetch_id, spot_id, feed, start_date, status, row_count, duration_ms, false AS is_new
FROM ingestion_log
UNION ALL
SELECT fetch_id, spot_id, feed, start_date, status, row_count, duration_ms, true
FROM fetch_outcomes
WHERE fetch_id NOT IN (SELECT fetch_id FROM ingestion_log)
