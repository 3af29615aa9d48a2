SELECT fetch_id, record_pos, spot_id, feed, datetime_utc,
       if(feed = 'rating', record ->> '$.rating.key', NULL) AS rating_key,
       if(feed = 'rating', record ->> '$.rating.value', NULL)::DOUBLE AS rating_value,
       if(feed = 'surf', record ->> '$.surf.min', NULL)::DOUBLE AS surf_min,
       if(feed = 'surf', record ->> '$.surf.max', NULL)::DOUBLE AS surf_max,
       if(feed = 'surf', record ->> '$.surf.plus', NULL)::BOOLEAN AS surf_plus,
       if(feed = 'surf', record ->> '$.surf.humanRelation', NULL) AS human_relation,
       if(feed = 'surf', record ->> '$.surf.raw.min', NULL)::DOUBLE AS raw_min,
       if(feed = 'surf', record ->> '$.surf.raw.max', NULL)::DOUBLE AS raw_max,
       if(feed = 'wind', record ->> '$.speed', NULL)::DOUBLE AS speed,
       if(feed = 'wind', record ->> '$.gust', NULL)::DOUBLE AS gust,
       if(feed = 'wind', record ->> '$.direction', NULL)::DOUBLE AS direction_deg,
       if(feed = 'wind', record ->> '$.directionType', NULL) AS direction_type,
       if(feed = 'tides', record ->> '$.type', NULL) AS tide_type,
       if(feed = 'tides', record ->> '$.height', NULL)::DOUBLE AS height_m
FROM landed_records
WHERE in_period AND feed IN ('rating', 'surf', 'wind', 'tides')
