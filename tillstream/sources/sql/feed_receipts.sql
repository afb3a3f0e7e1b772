-- The receipts of the receipt feed.
-- uses: feed_events
SELECT seq, tx_id, pay_channel, ts FROM feed_events WHERE feed = 'receipt'
