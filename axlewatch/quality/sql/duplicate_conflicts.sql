SELECT device_id, ts, count(*) AS copies,
    count(DISTINCT (speed, engine_temp, fuel_pct, latitude, longitude)) AS variants,
    min(reading_id) AS first_reading_id,
    NOT arg_min(is_valid, reading_id) AND bool_or(is_valid) AS valid_copy_lost
FROM judged_archive WHERE device_id IS NOT NULL AND ts IS NOT NULL
GROUP BY device_id, ts HAVING variants > 1
