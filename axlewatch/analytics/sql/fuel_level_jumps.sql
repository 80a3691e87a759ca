SELECT device_id, ts, previous_ts, CASE WHEN fuel_change > 0 THEN 'refuel' ELSE 'loss' END AS kind,
    fuel_before, fuel_pct AS fuel_after, fuel_change
FROM (
    SELECT *, lag(ts) OVER device AS previous_ts, lag(fuel_pct) OVER device AS fuel_before,
        round(fuel_pct - fuel_before, 2) AS fuel_change
    FROM clean_archive WHERE fuel_pct BETWEEN 0 AND 100
    WINDOW device AS (PARTITION BY device_id ORDER BY ts)
)
WHERE abs(fuel_change) >= 10
