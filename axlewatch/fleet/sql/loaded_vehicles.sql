-- The vehicle lines as they come out of CSV files.
SELECT * REPLACE (
    nullif(make, '') AS make, nullif(model, '') AS model, nullif(vehicle_class, '') AS vehicle_class,
    nullif(depot, '') AS depot, nullif(driver_id, '') AS driver_id
)
FROM vehicles WHERE device_id <> ''
