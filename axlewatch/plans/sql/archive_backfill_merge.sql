SELECT device_id, ts, speed, engine_temp, fuel_pct, latitude, longitude, 'stream' AS origin FROM clean_messages
UNION ALL
SELECT device_id, ts, speed, engine_temp, fuel_pct, latitude, longitude, 'archive'
FROM clean_archive ANTI JOIN clean_messages USING (device_id, ts)
