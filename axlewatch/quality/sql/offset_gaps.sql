SELECT msg_partition, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing,
    (lag(broker_ts) OVER log)::TIMESTAMP AS before_ts, broker_ts::TIMESTAMP AS after_ts
FROM telemetry_messages
WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
