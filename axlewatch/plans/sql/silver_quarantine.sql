-- Without ingested_at, which is the time of the run.
SELECT device_id, ts, speed, engine_temp, fuel_pct, latitude, longitude, reject_reason
FROM parsed_messages WHERE reject_reason IS NOT NULL
