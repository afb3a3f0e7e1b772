-- The app events that have a time, in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM app_events WHERE ts IS NOT NULL
