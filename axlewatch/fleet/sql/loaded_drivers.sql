-- The driver lines as they come out of CSV files.
SELECT * REPLACE (nullif(name, '') AS name, nullif(license_category, '') AS license_category)
FROM drivers WHERE driver_id <> ''
