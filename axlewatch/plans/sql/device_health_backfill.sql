WITH measured AS (FROM clean_archive)
SELECT * FROM {health_windows}
