-- The watermark with which each daily run of the cleaning stream starts.
SELECT broker_ts::DATE AS run_date,
    date_trunc('millisecond', max(max(ts)) OVER earlier_runs) - INTERVAL 10 MINUTE AS watermark
FROM parsed_messages
GROUP BY run_date
WINDOW earlier_runs AS (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
