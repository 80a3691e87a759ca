WITH RECURSIVE hot AS MATERIALIZED (
    SELECT cell_lat, cell_lon, count(*) FILTER (is_alert) AS alerts FROM listed_archive WHERE is_located
    GROUP BY ALL HAVING alerts >= 5 AND 3 * alerts >= count(*)
), reached AS (
    SELECT cell_lat, cell_lon, [cell_lat, cell_lon] AS origin FROM hot
    UNION
    SELECT hot.cell_lat, hot.cell_lon, origin
    FROM reached r JOIN hot ON abs(hot.cell_lat - r.cell_lat) <= 1 AND abs(hot.cell_lon - r.cell_lon) <= 1
), zoned AS (
    SELECT cell_lat, cell_lon, min(origin) AS corner FROM reached GROUP BY ALL
)
SELECT cell_lat, cell_lon, alerts, corner[1] AS zone_lat, corner[2] AS zone_lon,
    count(*) OVER (PARTITION BY corner) AS zone_cells, (sum(alerts) OVER (PARTITION BY corner))::BIGINT AS zone_alerts
FROM hot JOIN zoned USING (cell_lat, cell_lon)
