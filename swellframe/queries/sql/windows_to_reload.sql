WITH spot_feeds AS (
    SELECT DISTINCT spot_id, unnest(['rating', 'surf', 'swells', 'wind', 'tides', 'sunlight']) AS feed
    FROM ingestion_log
), planned AS (
    SELECT *, DATE '2020-01-01' + 16 * unnest(range(69))::INTEGER AS start_date FROM spot_feeds
), unsuccessful AS (
    SELECT spot_id, feed, start_date, count(DISTINCT fetch_id) AS attempts,
           first(error_text ORDER BY ingested_at DESC, fetch_id DESC) AS message
    FROM planned LEFT JOIN ingestion_log USING (spot_id, feed, start_date)
    GROUP BY ALL
    HAVING count(*) FILTER (status = 'success') = 0
)
SELECT spot_id, feed, start_date, if(feed = 'tides', 17, 16) AS window_days, attempts,
       if(attempts > 0, 'failed', 'never_attempted') AS reason,
       if(length(message) > 120, left(message, 120) || '...', message) AS last_error
FROM unsuccessful
