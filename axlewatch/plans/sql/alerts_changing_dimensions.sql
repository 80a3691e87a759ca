SELECT run_date, r.device_id, ts, engine_temp, max_safe_temp, depot, v.driver_id, name AS driver_name
FROM clean_messages r
JOIN run_watermarks ON broker_ts::DATE = run_date
JOIN loaded_vehicles v ON v.device_id = r.device_id AND v.landed_at::DATE <= run_date
LEFT JOIN loaded_drivers d ON d.driver_id = v.driver_id AND d.landed_at::DATE <= run_date
WHERE engine_temp > max_safe_temp AND coalesce(ts > watermark, true)
