WITH judged AS (
    SELECT run_date, is_valid, is_located
    FROM first_messages JOIN run_watermarks ON broker_ts::DATE = run_date
    WHERE (ts <= watermark) IS NOT TRUE
), verdicts AS (
    SELECT run_date, 'valid_record' AS rule, 'drop' AS action, is_valid AS holds FROM judged
    UNION ALL
    SELECT run_date, 'plausible_location', 'warn', is_located FROM judged
)
SELECT run_date, rule, action, count(*) FILTER (holds) AS passed, count(*) FILTER (NOT holds) AS failed
FROM verdicts GROUP BY ALL
