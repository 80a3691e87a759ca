SELECT *, NOT (null_device_id OR bad_timestamp OR speed_out_of_range OR temp_out_of_range) AS is_valid,
    count(*) AS messages
FROM (
    SELECT device_id IS NULL AS null_device_id, ts IS NULL AS bad_timestamp,
        speed NOT BETWEEN 0 AND 220 AS speed_out_of_range, engine_temp NOT BETWEEN 40 AND 200 AS temp_out_of_range
    FROM parsed_messages
)
GROUP BY ALL
