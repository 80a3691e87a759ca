-- The clean archived readings that have a current vehicle.
SELECT *, coalesce(engine_temp > max_safe_temp, false) AS is_alert
FROM clean_archive JOIN current_vehicles USING (device_id)
