WITH numbered AS (
    SELECT *, (device_id, sum(starts_trip::INT) OVER (PARTITION BY device_id ORDER BY ts)) AS track FROM clean_archive
), fixes AS (
    FROM numbered WHERE is_located
), legs AS (
    SELECT reading_id, distance_km FROM {moves} WHERE implied_kmh <= 220
)
SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
    coalesce(sum(distance_km), 0) AS distance_km, max(speed) AS max_speed, max(engine_temp) AS max_engine_temp
FROM numbered LEFT JOIN legs USING (reading_id) GROUP BY device_id, track
