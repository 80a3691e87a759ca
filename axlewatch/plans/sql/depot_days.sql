-- The daily summary of a relation named measured. Means are taken in whole millionths, so ties are exact.
SELECT date, depot, readings, means[1] AS avg_speed, means[2] AS avg_engine_temp, means[3] AS avg_fuel_pct
FROM (
    SELECT ts::DATE AS date, depot, count(*) AS readings,
        list_transform(
            [
                sum((speed * 1e6)::HUGEINT) // count(*),
                sum((engine_temp * 1e6)::HUGEINT) // count(*),
                sum(try_cast(fuel_pct * 1e6 AS HUGEINT)) // nullif(count(*) FILTER (isfinite(fuel_pct)), 0)
            ],
            lambda mean: sign(mean) * ((abs(mean) + 50000) // 100000) / 10
        ) AS means
    FROM measured GROUP BY 1, 2
)
