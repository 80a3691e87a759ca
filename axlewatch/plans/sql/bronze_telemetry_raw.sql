-- Without ingested_at, which is the time of the run.
SELECT decode(payload) AS raw_payload, broker_ts::TIMESTAMP AS event_hub_ts,
    msg_partition AS "partition", msg_offset AS "offset"
FROM telemetry_messages
