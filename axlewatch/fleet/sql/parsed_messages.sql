-- Every message with the reading in its payload.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
    FROM (SELECT *, try(decode(payload)) AS text FROM telemetry_messages)
), fields AS (
    SELECT *,
        object ->> 'ts' AS time_text,
        list_transform(
            json_extract(object, ['speed', 'engine_temp', 'fuel_pct', 'latitude', 'longitude']),
            lambda value: CASE
                WHEN json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    OR value::VARCHAR IN ('"NaN"', '"Infinity"', '"-Infinity"')
                THEN (value ->> '$')::DOUBLE
            END
        ) AS numbers
    FROM objects
)
SELECT msg_offset, msg_partition, broker_ts::TIMESTAMP AS broker_ts, payload, object,
    object ->> 'device_id' AS device_id,
    CASE WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\d')
        THEN try_cast(time_text AS TIMESTAMPTZ)::TIMESTAMP END AS ts,
    numbers[1] AS speed, numbers[2] AS engine_temp, numbers[3] AS fuel_pct,
    numbers[4] AS latitude, numbers[5] AS longitude,
    coalesce(speed BETWEEN 0 AND 220 AND engine_temp BETWEEN 40 AND 200, false)
        AND device_id IS NOT NULL AND ts IS NOT NULL AS is_valid,
    coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS is_located,
    CASE
        WHEN device_id IS NULL THEN 'null_device_id'
        WHEN ts IS NULL THEN 'bad_timestamp'
        WHEN speed NOT BETWEEN 0 AND 220 THEN 'speed_out_of_range'
        WHEN engine_temp NOT BETWEEN 40 AND 200 THEN 'temp_out_of_range'
    END AS reject_reason
FROM fields
