-- The payments among the order events, with times in UTC.
SELECT seq, order_id, tx_id, make_timestamp(epoch_us(ts)) AS ts
FROM order_events
WHERE event_type = 'pay'
