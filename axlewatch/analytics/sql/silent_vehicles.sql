SELECT device_id, depot, driver_id, max(ts) AS last_ts,
    (epoch_us(TIMESTAMP '2025-03-10') - epoch_us(last_ts)) / 3.6e9 AS silent_hours
FROM current_vehicles LEFT JOIN (FROM clean_archive WHERE ts < TIMESTAMP '2025-03-10') USING (device_id)
GROUP BY device_id, depot, driver_id
HAVING last_ts IS NULL OR last_ts < TIMESTAMP '2025-03-09'
