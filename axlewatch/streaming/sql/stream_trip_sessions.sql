WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 10 MINUTE, true) AS starts
    FROM clean_messages
)
SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
    avg(speed) AS avg_speed, max(engine_temp) AS max_engine_temp
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY device_id ORDER BY ts) AS trip FROM marked)
GROUP BY device_id, trip
HAVING end_ts + INTERVAL 10 MINUTE <= (SELECT watermark FROM clean_watermark)
