WITH lines AS (
    SELECT 'vehicles' AS folder, 'device_id,make,model,vehicle_class,year,depot,driver_id,max_safe_temp' AS header,
        [device_id, make, model, vehicle_class, year::VARCHAR, depot, driver_id, max_safe_temp::VARCHAR] AS fields
    FROM vehicles
    UNION ALL
    SELECT 'drivers', 'driver_id,name,license_category,hired_date',
        [driver_id, name, license_category, hired_date::VARCHAR]
    FROM drivers
)
SELECT folder, header,
    array_to_string(list_transform(fields, lambda field: CASE
        WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
        ELSE coalesce(field, '')
    END), ',') AS record
FROM lines
