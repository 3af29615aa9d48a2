-- One JSON value per element of data.<feed> in each good response of a known feed.
WITH arrays AS (
    SELECT fetch_id, spot_id, feed, start_date,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.' || feed) AS found
    FROM feed_payloads
    WHERE status_code = 200 AND feed IN ('rating', 'surf', 'swells', 'wind', 'tides', 'sunlight')
), elements AS (
    SELECT fetch_id, spot_id, feed, start_date,
           unnest(json_extract(found, '$[*]')) AS record,
           unnest(range(json_array_length(found)::BIGINT))::INTEGER AS record_pos
    FROM arrays
    WHERE json_type(found) = 'ARRAY'
)
SELECT *,
       (record ->> if(feed = 'sunlight', '$.midnight', '$.timestamp'))::BIGINT AS epoch_s,
       make_timestamp(epoch_s * 1000000) AS datetime_utc,
       timezone('America/Sao_Paulo', to_timestamp(epoch_s)) AS datetime_local,
       datetime_local <= TIMESTAMP '2022-12-31 23:59:59' AS in_period
FROM elements
