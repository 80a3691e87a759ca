WITH measured AS (
    FROM clean_messages JOIN loaded_vehicles USING (device_id)
    WHERE speed BETWEEN 0 AND 160 AND engine_temp BETWEEN 60 AND 130
)
SELECT * FROM {depot_days}
