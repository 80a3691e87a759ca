WITH sent_once AS (
    SELECT * REPLACE (broker_ts AS ts) FROM parsed_messages
    WHERE reject_reason = 'bad_timestamp' AND speed BETWEEN 0 AND 220 AND engine_temp BETWEEN 40 AND 200
    QUALIFY row_number() OVER (PARTITION BY payload ORDER BY broker_ts, msg_partition, msg_offset) = 1
)
SELECT device_id, ts, speed, engine_temp, fuel_pct, latitude, longitude, msg_partition, msg_offset
FROM sent_once ANTI JOIN clean_messages USING (device_id, ts)
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY msg_partition, msg_offset) = 1
