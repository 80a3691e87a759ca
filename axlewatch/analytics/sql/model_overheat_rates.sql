SELECT make, model, count(DISTINCT device_id) AS vehicle_count,
    count(DISTINCT device_id) FILTER (engine_temp > max_safe_temp) AS overheated_vehicles,
    count(ts) AS readings, count(*) FILTER (engine_temp > max_safe_temp) AS alerts,
    alerts / nullif(readings, 0) AS alert_rate,
    list(engine_temp ORDER BY engine_temp)[(95 * readings + 99) // 100] AS p95_engine_temp
FROM current_vehicles LEFT JOIN clean_archive USING (device_id) GROUP BY make, model
