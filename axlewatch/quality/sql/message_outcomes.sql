SELECT msg_partition, msg_offset, device_id, ts,
    CASE
        WHEN object IS NULL THEN 'malformed'
        WHEN reject_reason IS NOT NULL THEN reject_reason
        WHEN NOT is_valid THEN 'missing_measurement'
        WHEN row_number() OVER copies > 1 THEN 'duplicate'
        ELSE 'clean'
    END AS outcome
FROM parsed_messages
WINDOW copies AS (PARTITION BY device_id, ts ORDER BY broker_ts, msg_partition, msg_offset)
