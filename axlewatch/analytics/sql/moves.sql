-- Each row of a relation named fixes with the great-circle distance from the one before it in its track.
SELECT *, lag(ts) OVER route AS previous_ts,
    2 * 6371 * asin(sqrt(least(1, coalesce(
        pow(sin(radians(latitude - lag(latitude) OVER route) / 2), 2)
        + cos(radians(lag(latitude) OVER route)) * cos(radians(latitude))
            * pow(sin(radians(longitude - lag(longitude) OVER route) / 2), 2),
        0
    )))) AS distance_km,
    distance_km / ((epoch_us(ts) - epoch_us(previous_ts)) / 3.6e9) AS implied_kmh
FROM fixes WINDOW route AS (PARTITION BY track ORDER BY ts)
