WITH refetched AS (
    SELECT * FROM fetch_outcomes WHERE fetch_id NOT IN (SELECT fetch_id FROM ingestion_log)
), attempts_per_window AS (
    SELECT spot_id, feed, start_date, count(*) AS tries, bool_or(status = 'success') AS repaired
    FROM refetched
    GROUP BY ALL
), times_per_window AS (
    SELECT r.spot_id, r.feed, r.start_date, count(DISTINCT r.epoch_s) AS fetched,
           count(DISTINCT r.epoch_s) FILTER (s.moment IS NULL) AS absent
    FROM landed_rows r
    LEFT JOIN (SELECT DISTINCT feed, spot_id, moment FROM stored_readings) s
        ON s.feed = r.feed AND s.spot_id = r.spot_id AND s.moment = r.datetime_utc
    WHERE r.fetch_id IN (SELECT fetch_id FROM refetched)
    GROUP BY ALL
)
SELECT spot_id, feed, start_date, coalesce(tries, 0) AS refetches,
       CASE WHEN repaired THEN 'repaired' WHEN NOT repaired THEN 'failed_again'
            ELSE 'not_refetched' END AS outcome,
       coalesce(fetched, 0) AS times_fetched, coalesce(absent, 0) AS times_missing
FROM windows_to_reload
LEFT JOIN attempts_per_window USING (spot_id, feed, start_date)
LEFT JOIN times_per_window USING (spot_id, feed, start_date)
WHERE reason = 'failed'
