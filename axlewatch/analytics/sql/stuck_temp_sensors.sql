SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, engine_temp
FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts)
        - row_number() OVER (PARTITION BY device_id, engine_temp ORDER BY ts) AS run
    FROM clean_archive
)
GROUP BY device_id, engine_temp, run
HAVING readings >= 10 AND end_ts >= start_ts + INTERVAL 5 MINUTE
