WITH measured AS (FROM listed_archive)
SELECT * FROM {depot_days}
