SELECT ['date_depot', 'date', 'depot', 'total'][grouping(date, depot) + 1] AS level, date, depot,
    count(*) AS readings, count(DISTINCT device_id) AS devices, count(*) FILTER (is_alert) AS alerts,
    avg(speed) AS avg_speed, avg(engine_temp) AS avg_engine_temp
FROM (SELECT *, ts::DATE AS date FROM listed_archive)
GROUP BY CUBE (date, depot) HAVING readings > 0
