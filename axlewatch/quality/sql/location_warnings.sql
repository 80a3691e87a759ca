SELECT device_id, ts, latitude, longitude,
    CASE
        WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
        WHEN NOT (isfinite(latitude) AND isfinite(longitude)) THEN 'not_finite'
        ELSE 'off_the_globe'
    END AS problem
FROM clean_messages WHERE NOT is_located
