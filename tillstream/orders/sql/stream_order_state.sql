SELECT order_id, last(event_type ORDER BY ts, seq) AS last_event_type,
       make_timestamp(epoch_us(min(ts))) AS first_ts, make_timestamp(epoch_us(max(ts))) AS last_ts,
       last(tx_id ORDER BY ts, seq) FILTER (tx_id <> '') AS tx_id, count(*) AS event_count
FROM order_events
WHERE order_id IS NOT NULL AND ts IS NOT NULL
GROUP BY order_id
