WITH uploads AS (
    SELECT *, (make, model, vehicle_class, year, depot, driver_id, max_safe_temp) AS attributes FROM vehicles
    WHERE device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, landed_at ORDER BY row_id DESC) = 1
), changes AS (
    FROM uploads QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY device_id ORDER BY landed_at)
)
SELECT device_id, make, model, vehicle_class, year, depot, driver_id, max_safe_temp,
    (row_number() OVER history)::INT AS version_no, landed_at::TIMESTAMP AS valid_from,
    (lead(landed_at) OVER history)::TIMESTAMP AS valid_to
FROM changes WINDOW history AS (PARTITION BY device_id ORDER BY landed_at)
