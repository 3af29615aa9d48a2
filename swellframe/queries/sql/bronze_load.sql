WITH fetched AS (
    SELECT feed, spot_id, count(*) AS fetches, count(failure_kind) AS failed_fetches
    FROM fetch_outcomes
    GROUP BY ALL
)
SELECT feed, spot_id, fetches, failed_fetches,
       count(fetch_id) FILTER (in_period) AS rows_stored,
       count(fetch_id) FILTER (in_period IS NOT TRUE) AS rows_cut,
       min(datetime_utc) FILTER (in_period) AS first_time,
       max(datetime_utc) FILTER (in_period) AS last_time
FROM fetched LEFT JOIN landed_rows USING (feed, spot_id)
GROUP BY ALL
