SELECT device_id, ts, speed, engine_temp, fuel_pct, latitude, longitude,
    (epoch_us(broker_ts) - epoch_us(ts)) / 60e6 AS delay_minutes
FROM clean_messages JOIN run_watermarks ON broker_ts::DATE = run_date
WHERE ts <= watermark
