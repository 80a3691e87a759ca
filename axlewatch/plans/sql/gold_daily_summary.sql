WITH measured AS (FROM clean_messages JOIN loaded_vehicles USING (device_id))
SELECT * FROM {depot_days}
