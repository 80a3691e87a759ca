WITH fixes AS (SELECT *, device_id AS track FROM clean_archive WHERE is_located)
SELECT device_id, ts, previous_ts, distance_km, implied_kmh FROM {moves} WHERE distance_km > 1 AND implied_kmh > 220
