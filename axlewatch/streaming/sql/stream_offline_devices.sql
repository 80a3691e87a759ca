SELECT device_id, ts AS last_ts, ts + INTERVAL 30 MINUTE AS offline_at, speed AS last_speed
FROM clean_messages
QUALIFY coalesce(lead(ts) OVER (PARTITION BY device_id ORDER BY ts) > offline_at, true)
    AND offline_at < (SELECT watermark FROM clean_watermark)
