-- The payments of the order feed.
-- uses: feed_events
SELECT seq, order_id, tx_id, ts FROM feed_events WHERE feed = 'order' AND event_type = 'pay'
