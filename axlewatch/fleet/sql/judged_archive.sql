-- Each archived reading once.
SELECT DISTINCT * REPLACE (ts::TIMESTAMP AS ts, ingested_at::TIMESTAMP AS ingested_at),
    coalesce(speed BETWEEN 0 AND 220 AND engine_temp BETWEEN 40 AND 200, false)
        AND device_id IS NOT NULL AND ts IS NOT NULL AS is_valid,
    coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS is_located
FROM sensor_readings
