SELECT broker_ts::DATE AS date, reject_reason, count(*) AS rejected, count(DISTINCT device_id) AS devices,
    rejected / sum(rejected) OVER (PARTITION BY date) AS share
FROM parsed_messages GROUP BY date, reject_reason
QUALIFY reject_reason IS NOT NULL
