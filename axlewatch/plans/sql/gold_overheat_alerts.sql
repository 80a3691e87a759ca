SELECT ts, device_id, engine_temp, max_safe_temp, speed, latitude, longitude, make, model, depot, driver_id,
    name AS driver_name
FROM clean_messages JOIN loaded_vehicles USING (device_id) LEFT JOIN loaded_drivers USING (driver_id)
WHERE engine_temp > max_safe_temp
