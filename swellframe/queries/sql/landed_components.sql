-- One JSON value per component of each landed swell record.
SELECT *,
       unnest(json_extract(record, '$.swells[*]')) AS component,
       unnest(range(len(json_extract(record, '$.swells[*]'))))::INTEGER AS slot
FROM landed_records
WHERE feed = 'swells'
