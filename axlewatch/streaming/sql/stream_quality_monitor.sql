SELECT time_bucket(INTERVAL 10 MINUTE, broker_ts) AS window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    count(*) AS messages, count(*) FILTER (NOT is_valid) AS failed,
    failed / messages AS failed_share, 10 * failed > messages AS alarm
FROM parsed_messages
GROUP BY window_start
HAVING window_end <= (SELECT max(broker_ts) - INTERVAL 15 MINUTE FROM parsed_messages)
