-- uses: payments as paid, receipts as received
SELECT tx_id,
       CASE WHEN r.n IS NULL THEN 'unmatched_pay'
            WHEN p.n IS NULL THEN 'unmatched_receipt'
            ELSE 'matched' END AS status,
       coalesce(p.n, 0) AS payments, coalesce(r.n, 0) AS receipts,
       p.ts AS pay_ts, r.ts AS receipt_ts
FROM (SELECT tx_id, count(*) AS n, min(ts) AS ts FROM paid
      WHERE tx_id <> '' GROUP BY tx_id) p
FULL JOIN (SELECT tx_id, count(*) AS n, min(ts) AS ts FROM received
           WHERE tx_id <> '' GROUP BY tx_id) r USING (tx_id)
