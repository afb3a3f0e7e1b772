-- The logins of the login feed.
-- uses: feed_events
SELECT seq, user_id, ts, event_type IS NOT DISTINCT FROM 'fail' AS failed
FROM feed_events
WHERE feed = 'login'
