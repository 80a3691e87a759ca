SELECT device_id, ts, speed, engine_temp, fuel_pct, latitude, longitude, msg_partition, msg_offset
FROM parsed_messages WHERE is_valid AND ts <= broker_ts + INTERVAL 5 MINUTE
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY broker_ts, msg_partition, msg_offset) = 1
