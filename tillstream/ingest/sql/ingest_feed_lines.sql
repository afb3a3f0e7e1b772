-- uses: feed_events
SELECT * FROM feed_events
