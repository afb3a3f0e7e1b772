-- The fitting pairs and the leftovers of two tables named payments and receipts.
SELECT CASE WHEN r.seq IS NULL THEN 'unmatched_pay'
            WHEN p.seq IS NULL THEN 'unmatched_receipt'
            ELSE 'matched' END AS status,
       coalesce(p.tx_id, r.tx_id) AS tx_id, p.seq AS pay_seq, p.order_id, p.ts AS pay_ts,
       r.seq AS receipt_seq, r.pay_channel, r.ts AS receipt_ts
FROM payments p
FULL JOIN receipts r
       ON r.tx_id = nullif(p.tx_id, '')
      AND r.ts BETWEEN p.ts - INTERVAL 3 SECOND AND p.ts + INTERVAL 5 SECOND
