WITH fields AS (
    SELECT broker_ts, field.key AS field_name,
        CASE field.type
            WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'number'
            WHEN 'UBIGINT' THEN 'number' ELSE lower(field.type)
        END AS json_type
    FROM parsed_messages, json_each(object) AS field
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, field.key ORDER BY field.id DESC) = 1
)
SELECT field_name, json_type, count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
    (field_name IN ('device_id', 'ts') AND json_type IN ('string', 'null'))
        OR (field_name IN ('speed', 'engine_temp', 'fuel_pct', 'latitude', 'longitude')
            AND json_type IN ('number', 'null')) AS expected
FROM fields GROUP BY field_name, json_type
