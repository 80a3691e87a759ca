SELECT ingested_at::DATE AS date, measurement, count(*) AS readings,
    count(*) FILTER (value IS NULL) AS null_count, count(*) FILTER (NOT isfinite(value)) AS non_finite,
    min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value, stddev_pop(value) FILTER (isfinite(value)) AS stddev_value
FROM judged_archive
UNPIVOT INCLUDE NULLS (value FOR measurement IN (speed, engine_temp, fuel_pct, latitude, longitude))
GROUP BY 1, 2
