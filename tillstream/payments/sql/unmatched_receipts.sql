-- uses: payments, receipts, fits
SELECT seq, tx_id, pay_channel, ts,
       CASE WHEN coalesce(tx_id, '') = '' THEN 'no_id'
            WHEN tx_id IN (SELECT tx_id FROM payments) THEN 'off_time'
            ELSE 'no_payment' END AS reason
FROM receipts
WHERE seq NOT IN (SELECT receipt_seq FROM fits)
