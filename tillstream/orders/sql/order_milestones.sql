-- Each stored order's earliest creation and payment.
SELECT order_id, make_timestamp(min(epoch_us(ts)) FILTER (event_type = 'create')) AS create_ts,
       make_timestamp(min(epoch_us(ts)) FILTER (event_type = 'pay')) AS pay_ts
FROM order_events
WHERE order_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('create', 'pay')
GROUP BY order_id
