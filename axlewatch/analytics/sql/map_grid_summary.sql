SELECT cell_lat, cell_lon, count(*) AS readings, count(DISTINCT device_id) AS devices,
    count(*) FILTER (engine_temp > max_safe_temp) AS alerts,
    avg(speed) AS avg_speed, max(engine_temp) AS max_engine_temp
FROM clean_archive LEFT JOIN current_vehicles USING (device_id) WHERE is_located GROUP BY ALL
