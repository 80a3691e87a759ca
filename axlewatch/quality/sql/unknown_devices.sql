WITH spellings AS (
    SELECT device_id,
        translate(trim(device_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling
    FROM (SELECT device_id FROM clean_archive UNION SELECT device_id FROM vehicles)
), listed AS (
    SELECT spelling, min(device_id) AS likely_device_id FROM spellings SEMI JOIN vehicles USING (device_id) GROUP BY 1
)
SELECT device_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts, likely_device_id
FROM clean_archive ANTI JOIN vehicles USING (device_id)
JOIN spellings USING (device_id) LEFT JOIN listed USING (spelling)
GROUP BY ALL
