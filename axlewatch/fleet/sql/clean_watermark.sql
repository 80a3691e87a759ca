-- How far the windows over the clean table have closed.
SELECT date_trunc('millisecond', max(ts)) - INTERVAL 15 MINUTE AS watermark FROM clean_messages
