SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, depot, count(*) AS readings,
    count(*) FILTER (engine_temp > max_safe_temp) AS alerts,
    avg(engine_temp) AS avg_engine_temp, max(engine_temp) AS max_engine_temp
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM clean_messages JOIN current_vehicles USING (device_id)
)
WHERE window_end <= (SELECT watermark FROM clean_watermark)
GROUP BY window_start, depot
