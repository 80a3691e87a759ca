WITH names AS (
    SELECT driver_id, first(name ORDER BY landed_at DESC, row_id DESC) AS driver_name FROM drivers GROUP BY 1
), driven AS (
    SELECT *, round(lag(speed) OVER (PARTITION BY device_id ORDER BY ts) - speed, 2) AS slowed_by FROM listed_archive
)
SELECT driver_id, driver_name, count(DISTINCT device_id) AS devices, count(*) AS readings,
    count(*) FILTER (speed > 100) AS speeding, count(*) FILTER (gap_us <= 3000000 AND slowed_by >= 20) AS hard_brakes,
    count(*) FILTER (is_alert) AS alerts
FROM driven LEFT JOIN names USING (driver_id) WHERE driver_id IS NOT NULL GROUP BY ALL
