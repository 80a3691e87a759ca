SELECT device_id, count(DISTINCT ts) AS hot_readings, count(*) AS alerts, alerts - hot_readings AS surplus
FROM {gold_overheat_alerts}
GROUP BY device_id HAVING surplus > 0
