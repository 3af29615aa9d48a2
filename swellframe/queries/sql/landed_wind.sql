-- The typed wind records of all responses that have a time, whatever their date.
SELECT fetch_id, record_pos, spot_id, datetime_utc, datetime_local,
       (record ->> '$.speed')::DOUBLE AS speed,
       (record ->> '$.gust')::DOUBLE AS gust,
       (record ->> '$.direction')::DOUBLE AS direction_deg,
       record ->> '$.directionType' AS direction_type,
       epoch_s, start_date
FROM landed_records
WHERE feed = 'wind' AND epoch_s IS NOT NULL
