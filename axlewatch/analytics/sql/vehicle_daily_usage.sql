WITH intervals AS (
    SELECT *, lead(gap_us) OVER device AS length_us, lead(fuel_pct) OVER device AS next_fuel
    FROM clean_archive WINDOW device AS (PARTITION BY device_id ORDER BY ts)
)
SELECT device_id, ts::DATE AS date, sum(length_us) / 1e6 AS engine_seconds,
    coalesce(sum(length_us) FILTER (speed = 0), 0) / 1e6 AS idle_seconds,
    sum(speed * length_us) / sum(length_us) AS weighted_speed,
    coalesce(sum(fuel_pct - next_fuel) FILTER (0 <= next_fuel AND next_fuel < fuel_pct AND fuel_pct <= 100), 0)
        AS fuel_used
FROM intervals WHERE length_us <= 600000000 GROUP BY 1, 2
