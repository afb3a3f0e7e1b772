-- The logins that have a user and a time, in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts),
       event_type IS NOT DISTINCT FROM 'fail' AS failed
FROM login_events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
