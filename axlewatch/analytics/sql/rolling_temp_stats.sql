SELECT device_id, ts, engine_temp, count(*) OVER recent AS window_readings,
    avg(engine_temp) OVER recent AS rolling_avg_temp, max(engine_temp) OVER recent AS rolling_max_temp
FROM clean_archive
WINDOW recent AS (PARTITION BY device_id ORDER BY epoch_us(ts) RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW)
