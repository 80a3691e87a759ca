-- The most recent line of each device.
SELECT * REPLACE (landed_at::TIMESTAMP AS landed_at) FROM vehicles
WHERE device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY landed_at DESC, row_id DESC) = 1
