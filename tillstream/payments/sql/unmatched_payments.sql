-- uses: payments, receipts, fits
SELECT seq, order_id, tx_id, ts,
       CASE WHEN coalesce(tx_id, '') = '' THEN 'no_id'
            WHEN tx_id IN (SELECT tx_id FROM receipts) THEN 'off_time'
            ELSE 'no_receipt' END AS reason
FROM payments
WHERE seq NOT IN (SELECT pay_seq FROM fits)
