WITH arrivals AS (
    SELECT run_date, watermark, count(*) AS received, count(*) FILTER (ts <= watermark) AS late
    FROM parsed_messages JOIN run_watermarks ON broker_ts::DATE = run_date GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM clean_messages WHERE broker_ts::DATE = run_date AND coalesce(ts > watermark, true)
) AS written
FROM arrivals
