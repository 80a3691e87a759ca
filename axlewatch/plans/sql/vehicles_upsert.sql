SELECT device_id, make, model, vehicle_class, year, depot, driver_id, max_safe_temp, landed_at, row_id
FROM current_vehicles
