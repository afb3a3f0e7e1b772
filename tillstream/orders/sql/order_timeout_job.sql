-- uses: feed_events as order_log, creation_outcomes
SELECT * FROM creation_outcomes
