WITH measured AS (FROM clean_messages)
SELECT * FROM {health_windows} WHERE window_end <= (SELECT watermark FROM clean_watermark)
