WITH judged AS (
    SELECT p.*, coalesce(c.records, 0) AS row_count,
           CASE WHEN status_code IS NULL THEN 'transport'
                WHEN status_code <> 200 THEN 'http'
                WHEN NOT coalesce(json_valid(body), false) THEN 'bad_json'
                WHEN c.records IS NULL THEN 'no_records'
           END AS failure_kind
    FROM feed_payloads p
    LEFT JOIN (SELECT fetch_id, count(*) AS records FROM landed_rows GROUP BY ALL) c USING (fetch_id)
    WHERE feed IN ('rating', 'surf', 'swells', 'wind', 'tides', 'sunlight')
)
SELECT fetch_id, spot_id, feed, start_date, if(failure_kind IS NULL, 'success', 'failure') AS status,
       failure_kind, row_count, duration_ms
FROM judged
