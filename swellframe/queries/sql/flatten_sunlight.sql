SELECT fetch_id, record_pos, spot_id, datetime_local::DATE AS date_local, datetime_utc AS midnight,
       make_timestamp((record ->> '$.dawn')::BIGINT * 1000000) AS dawn,
       make_timestamp((record ->> '$.sunrise')::BIGINT * 1000000) AS sunrise,
       make_timestamp((record ->> '$.sunset')::BIGINT * 1000000) AS sunset,
       make_timestamp((record ->> '$.dusk')::BIGINT * 1000000) AS dusk
FROM landed_records
WHERE feed = 'sunlight' AND in_period
