-- The first message of each device and time, valid or not.
SELECT * FROM parsed_messages
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY broker_ts, msg_partition, msg_offset) = 1
