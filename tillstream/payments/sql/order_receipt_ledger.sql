-- uses: order_status_backfill, payments, fits
WITH paid AS (
    SELECT order_id, first(seq ORDER BY ts, seq) AS pay_seq, first(tx_id ORDER BY ts, seq) AS tx_id,
           count(DISTINCT nullif(tx_id, '')) AS tx_count
    FROM payments
    WHERE ts IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, status, paid.tx_id, receipt_ts, pay_channel, coalesce(tx_count, 0) AS tx_count
FROM order_status_backfill LEFT JOIN paid USING (order_id) LEFT JOIN fits USING (pay_seq)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY receipt_ts, receipt_seq) = 1
