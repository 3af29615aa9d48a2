-- The typed swell components of all responses that have a time, whatever their date.
SELECT fetch_id, record_pos, slot, spot_id, epoch_s, datetime_utc,
       (record ->> '$.utcOffset')::INTEGER AS utc_offset,
       (record ->> '$.power')::DOUBLE AS total_power,
       (component ->> '$.height')::DOUBLE AS height_m,
       (component ->> '$.period')::DOUBLE AS period_s,
       (component ->> '$.direction')::DOUBLE AS direction_deg,
       (component ->> '$.power')::DOUBLE AS swell_power,
       (component ->> '$.impact')::DOUBLE AS impact,
       in_period
FROM landed_components
WHERE epoch_s IS NOT NULL
