WITH pairs AS (
    SELECT *, lead(ts) OVER device AS next_ts, lead(speed) OVER device AS next_speed,
        lead(engine_temp) OVER device AS next_temp
    FROM clean_archive WINDOW device AS (PARTITION BY device_id ORDER BY ts)
    QUALIFY next_ts <= ts + INTERVAL 10 MINUTE
), minutes AS (
    SELECT *, unnest(range(date_trunc('minute', ts) + INTERVAL 1 MINUTE, next_ts, INTERVAL 1 MINUTE)) AS minute_ts
    FROM pairs
)
SELECT device_id, minute_ts, speed + (next_speed - speed) * share AS speed,
    engine_temp + (next_temp - engine_temp) * share AS engine_temp, true AS interpolated
FROM (SELECT *, (epoch_us(minute_ts) - epoch_us(ts)) / (epoch_us(next_ts) - epoch_us(ts)) AS share FROM minutes)
UNION ALL
SELECT device_id, ts, speed, engine_temp, false FROM clean_archive WHERE ts = date_trunc('minute', ts)
