SELECT a.device_id, a.ts, a.engine_temp, count(p.ts) AS prior_readings,
    avg(p.speed) AS prior_avg_speed, min(p.engine_temp) AS prior_min_temp
FROM clean_messages a
JOIN current_vehicles v ON v.device_id = a.device_id AND a.engine_temp > v.max_safe_temp
LEFT JOIN clean_messages p ON p.device_id = a.device_id AND p.ts >= a.ts - INTERVAL 5 MINUTE AND p.ts < a.ts
GROUP BY ALL
