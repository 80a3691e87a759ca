SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS alerts, max(engine_temp) AS peak_temp,
    first(ts ORDER BY engine_temp DESC, ts) AS peak_ts, max_safe_temp
FROM (
    SELECT *, sum((starts_trip OR NOT is_alert)::INT) OVER (PARTITION BY device_id ORDER BY ts) AS episode
    FROM listed_archive
)
WHERE is_alert GROUP BY device_id, episode, max_safe_temp
