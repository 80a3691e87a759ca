SELECT msg_partition AS "partition", count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - messages AS skipped_offsets,
    min(broker_ts)::TIMESTAMP AS first_ts, max(broker_ts)::TIMESTAMP AS last_ts
FROM telemetry_messages GROUP BY msg_partition
