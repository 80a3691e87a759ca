WITH lines AS (
    SELECT device_id, driver_id, (device_id, make, model, vehicle_class, year, depot, driver_id, max_safe_temp) AS line
    FROM vehicles
)
SELECT 'repeated_device' AS finding, device_id AS id, count(*) AS row_count, count(DISTINCT line) AS variants
FROM lines WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(*) > 1
UNION ALL
SELECT 'repeated_driver', driver_id, count(*), count(DISTINCT (name, license_category, hired_date))
FROM drivers WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) > 1
UNION ALL
SELECT 'missing_driver', driver_id, count(*), count(DISTINCT line)
FROM lines ANTI JOIN drivers USING (driver_id) WHERE driver_id IS NOT NULL GROUP BY driver_id
UNION ALL
SELECT 'shared_driver', driver_id, count(*), count(DISTINCT line)
FROM lines WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(DISTINCT device_id) > 1
