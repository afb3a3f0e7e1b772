-- Every stored payment with every receipt that fits it.
-- uses: payments, receipts
SELECT p.tx_id, p.seq AS pay_seq, p.ts AS pay_ts,
       r.seq AS receipt_seq, r.ts AS receipt_ts, pay_channel
FROM payments p
JOIN receipts r
  ON r.tx_id = p.tx_id AND r.ts BETWEEN p.ts - INTERVAL 3 SECOND AND p.ts + INTERVAL 5 SECOND
WHERE p.tx_id <> ''
