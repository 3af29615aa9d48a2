SELECT spot_id, make_timestamp(opens * 1000000) AS window_start,
       make_timestamp((opens + 21600) * 1000000) AS window_end,
       count(*) AS readings, count(*) FILTER (speed <= 20) AS good_wind_readings,
       avg(speed) AS avg_speed_kph, max(gust) AS max_gust_kph
FROM (
    SELECT *, (floor(epoch_s / 10800)::BIGINT - unnest([0, 1])) * 10800 AS opens
    FROM (SELECT DISTINCT * FROM bronze_wind)
)
GROUP BY spot_id, opens
