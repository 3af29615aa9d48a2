SELECT spot_id, count(low) AS min_pairs, round(avg(low), 12) AS min_bias_m,
       count(high) AS max_pairs, round(avg(high), 12) AS max_bias_m
FROM (
    SELECT spot_id, wave_height_min_m - wave_height_raw_min_m AS low,
           wave_height_max_m - wave_height_raw_max_m AS high
    FROM stg_surf
)
GROUP BY spot_id
