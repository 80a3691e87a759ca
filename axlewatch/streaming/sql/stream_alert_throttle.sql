WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT device_id, ts, engine_temp, max_safe_temp, depot
    FROM clean_messages JOIN current_vehicles USING (device_id) WHERE engine_temp > max_safe_temp
), notified AS (
    SELECT device_id, min(ts) AS ts FROM alerts GROUP BY device_id
    UNION ALL
    SELECT a.device_id, min(a.ts)
    FROM notified n JOIN alerts a ON a.device_id = n.device_id AND a.ts >= n.ts + INTERVAL 10 MINUTE
    GROUP BY a.device_id
)
SELECT * FROM alerts SEMI JOIN notified USING (device_id, ts)
