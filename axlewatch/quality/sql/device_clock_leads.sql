SELECT device_id, count(*) AS messages, count(*) FILTER (ts > broker_ts) AS ahead,
    count(*) FILTER (ts >= broker_ts + INTERVAL 10 MINUTE) AS disruptive,
    max(epoch_us(ts) - epoch_us(broker_ts)) / 1e6 AS max_lead_seconds,
    min(broker_ts) FILTER (ts > broker_ts) AS first_seen, max(broker_ts) FILTER (ts > broker_ts) AS last_seen
FROM parsed_messages
WHERE device_id IS NOT NULL AND ts IS NOT NULL
GROUP BY device_id HAVING ahead > 0
