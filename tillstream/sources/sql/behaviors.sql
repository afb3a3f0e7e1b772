-- The behavior events, with times in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM behavior_events
