-- What counts as a row of a response: a record or, for swells, a component.
SELECT fetch_id, spot_id, feed, start_date, epoch_s, datetime_utc, in_period
FROM landed_records
WHERE feed <> 'swells'
UNION ALL
SELECT fetch_id, spot_id, feed, start_date, epoch_s, datetime_utc, in_period
FROM landed_components
