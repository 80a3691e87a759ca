SELECT depot, (row_number() OVER (PARTITION BY depot ORDER BY alerts DESC, peak_temp DESC, device_id))::INT AS place,
    device_id, alerts, readings, peak_temp
FROM (
    SELECT depot, device_id, count(*) FILTER (is_alert) AS alerts, count(*) AS readings, max(engine_temp) AS peak_temp
    FROM listed_archive GROUP BY ALL
)
WHERE alerts > 0 QUALIFY place <= 5
