-- The first archived copy of each reading if it is valid, with the time since the device's last such reading.
SELECT *,
    epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY device_id ORDER BY ts) AS gap_us,
    coalesce(gap_us > 600000000, true) AS starts_trip,
    CASE WHEN is_located THEN floor(latitude * 100)::INT END AS cell_lat,
    CASE WHEN is_located THEN floor(longitude * 100)::INT END AS cell_lon
FROM (FROM judged_archive QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY reading_id) = 1)
WHERE is_valid
