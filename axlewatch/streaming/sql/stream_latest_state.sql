SELECT device_id, max(ts) AS last_ts, arg_max(speed, ts) AS speed, arg_max(engine_temp, ts) AS engine_temp,
    arg_max(fuel_pct, ts) FILTER (fuel_pct BETWEEN 0 AND 100) AS fuel_pct,
    max(ts) FILTER (is_located) AS position_ts,
    arg_max(latitude, ts) FILTER (is_located) AS latitude, arg_max(longitude, ts) FILTER (is_located) AS longitude
FROM clean_messages GROUP BY device_id
