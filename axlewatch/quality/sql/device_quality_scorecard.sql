SELECT device_id, count(*) AS received, count(*) FILTER (NOT is_valid) AS invalid,
    count(ts) - count(DISTINCT ts) AS resent,
    count(*) FILTER (ingested_at > ts + INTERVAL 10 MINUTE) AS delayed,
    count(*) FILTER (NOT is_located) AS unlocated, invalid / received AS invalid_share
FROM judged_archive WHERE device_id IS NOT NULL GROUP BY device_id
