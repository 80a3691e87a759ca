-- The health table of a relation named measured. Means are taken in whole millionths, so ties are exact.
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    device_id,
    (sum((engine_temp * 1e6)::HUGEINT) // count(*) + 50000) // 100000 / 10 AS avg_engine_temp,
    round(max(engine_temp)::DECIMAL(18, 6), 1)::DOUBLE AS max_engine_temp,
    (sum((speed * 1e6)::HUGEINT) // count(*) + 50000) // 100000 / 10 AS avg_speed,
    round(max(speed)::DECIMAL(18, 6), 1)::DOUBLE AS max_speed,
    count(*) AS reading_count
FROM measured GROUP BY window_start, device_id
