SELECT run_date, lag(received, 1, 0) OVER runs AS expired, received AS raw_rows,
    (sum(written) OVER runs)::BIGINT AS clean_rows, (sum(coalesce(rejected, 0)) OVER runs)::BIGINT AS quarantine_rows
FROM {late_data_report}
LEFT JOIN (
    SELECT broker_ts::DATE AS run_date, count(reject_reason) AS rejected FROM parsed_messages GROUP BY ALL
) USING (run_date)
WINDOW runs AS (ORDER BY run_date)
