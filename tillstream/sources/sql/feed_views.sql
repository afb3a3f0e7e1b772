-- The views among the behavior lines.
-- uses: feed_events
SELECT user_id, item_id, ts FROM feed_events WHERE feed = 'behavior' AND behavior = 'pv'
