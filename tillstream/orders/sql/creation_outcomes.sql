-- Each creation in a table named order_log, as paid or timed out.
SELECT c.order_id, c.seq AS create_seq, if(min(p.ts) IS NULL, 'timeout', 'paid') AS status,
       c.ts AS create_ts, min(p.ts) AS pay_ts, c.ts + INTERVAL 900 SECOND AS deadline,
       if(status = 'paid', 'payed_successfully',
          concat('timeout:+', floor(epoch_us(deadline) / 1000)::BIGINT)) AS msg
FROM order_log c
LEFT JOIN order_log p
       ON p.order_id = c.order_id AND p.event_type = 'pay'
      AND (p.ts, p.seq) > (c.ts, c.seq) AND p.ts < c.ts + INTERVAL 900 SECOND
WHERE c.event_type = 'create' AND c.order_id IS NOT NULL AND c.ts IS NOT NULL
GROUP BY c.order_id, c.seq, c.ts
