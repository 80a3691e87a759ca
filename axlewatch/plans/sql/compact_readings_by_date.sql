-- Without file_count, which depends on the size of the data.
SELECT ts::DATE AS date, count(*) AS readings, count(DISTINCT device_id) AS devices,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM clean_archive GROUP BY 1
