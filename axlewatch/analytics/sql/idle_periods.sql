SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts,
    (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS idle_seconds, count(*) AS readings,
    first(latitude ORDER BY ts) AS latitude, first(longitude ORDER BY ts) AS longitude
FROM (
    SELECT *, sum((starts_trip OR speed <> 0)::INT) OVER (PARTITION BY device_id ORDER BY ts) AS period
    FROM clean_archive
)
WHERE speed = 0 GROUP BY device_id, period HAVING idle_seconds >= 180
