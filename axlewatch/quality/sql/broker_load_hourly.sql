WITH seconds AS (
    SELECT date_trunc('second', broker_ts::TIMESTAMP) AS second_start, msg_partition, count(*) AS messages,
        sum(coalesce(octet_length(payload), 0)) AS bytes, max(coalesce(octet_length(payload), 0)) AS largest
    FROM telemetry_messages GROUP BY ALL
)
SELECT date_trunc('hour', second_start) AS hour_start, msg_partition,
    sum(messages)::BIGINT AS messages, sum(bytes)::BIGINT AS payload_bytes,
    max(messages) AS peak_messages_per_second, max(bytes)::BIGINT AS peak_bytes_per_second,
    max(largest)::INT AS largest_payload_bytes
FROM seconds GROUP BY ALL
