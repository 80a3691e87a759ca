WITH lags AS (
    SELECT epoch_us(max(ts) OVER earlier) - epoch_us(ts) AS lag_us FROM clean_messages
    WINDOW earlier AS (ORDER BY broker_ts, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, late / greatest(readings, 1) AS late_share
FROM (
    SELECT delay_minutes, (SELECT count(*) FROM lags) AS readings,
        (SELECT count(*) FROM lags WHERE lag_us >= delay_minutes * 60000000::BIGINT) AS late
    FROM (SELECT unnest([1, 5, 10, 15, 60, 1440]) AS delay_minutes)
)
