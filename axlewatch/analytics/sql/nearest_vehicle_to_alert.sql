WITH alerts AS (
    FROM listed_archive WHERE is_alert AND is_located
    QUALIFY row_number() OVER (PARTITION BY device_id, ts::DATE ORDER BY ts) = 1
), candidates AS (
    SELECT a.reading_id, h.reading_id AS helper_id, h.device_id AS helper_device_id, h.ts AS helper_ts,
        2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(h.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(h.latitude)) * pow(sin(radians(h.longitude - a.longitude) / 2), 2)
        ))) AS distance_km
    FROM alerts a JOIN (FROM clean_archive WHERE is_located) h
        ON h.device_id <> a.device_id AND h.ts BETWEEN a.ts - INTERVAL 5 MINUTE AND a.ts
)
SELECT device_id, ts, helper_device_id, helper_ts, distance_km
FROM alerts LEFT JOIN (FROM candidates WHERE distance_km <= 5) USING (reading_id)
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY distance_km, helper_id) = 1
