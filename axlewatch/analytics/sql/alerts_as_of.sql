WITH judged AS (
    SELECT r.device_id, ts, engine_temp, max_safe_temp, depot, driver_id
    FROM clean_archive r JOIN vehicles v ON v.device_id = r.device_id AND v.landed_at::TIMESTAMP <= ts
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY landed_at DESC, row_id DESC) = 1
)
SELECT judged.*, name AS driver_name
FROM judged LEFT JOIN drivers d ON d.driver_id = judged.driver_id AND d.landed_at::TIMESTAMP <= ts
WHERE engine_temp > max_safe_temp
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY landed_at DESC, row_id DESC) = 1
