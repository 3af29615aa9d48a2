-- The archive's manifest, less the place where each body is stored.
SELECT p.spot_id, p.feed, p.start_date, fetch_id, status_code, p.duration_ms,
       sha256(body) AS hash_sha256, if(status_code = 200, row_count, NULL) AS records_estimated
FROM feed_payloads p JOIN fetch_outcomes USING (fetch_id)
WHERE starts_with(content_type, 'application/json') AND json_valid(body)
QUALIFY row_number() OVER (
    PARTITION BY p.spot_id, p.feed, p.start_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
