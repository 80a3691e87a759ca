WITH judged AS (
    SELECT 'valid_record' AS rule, is_valid AS holds FROM first_messages
    UNION ALL SELECT 'plausible_location', is_located FROM first_messages
    UNION ALL SELECT 'has_device_id', coalesce(device_id <> '', false) FROM vehicles
    UNION ALL SELECT 'has_driver_id', coalesce(driver_id <> '', false) FROM drivers
)
SELECT table_name, rule, action, count(*) FILTER (holds) AS passed, count(*) FILTER (NOT holds) AS failed
FROM (VALUES
    ('silver.telemetry', 'valid_record', 'drop'),
    ('silver.telemetry', 'plausible_location', 'warn'),
    ('silver.vehicles', 'has_device_id', 'drop'),
    ('silver.drivers', 'has_driver_id', 'drop')
) AS rules (table_name, rule, action)
LEFT JOIN judged USING (rule)
GROUP BY ALL
