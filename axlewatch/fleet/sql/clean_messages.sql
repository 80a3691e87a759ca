-- The rows of the clean table when nothing is late.
SELECT * FROM first_messages WHERE is_valid
