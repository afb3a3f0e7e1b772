-- uses: payments, receipts, fits
WITH RECURSIVE choices AS (
    SELECT tx_id, pay_seq, list(receipt_seq ORDER BY receipt_ts, receipt_seq) AS fitting,
           row_number() OVER (PARTITION BY tx_id ORDER BY pay_ts, pay_seq) AS turn
    FROM fits
    GROUP BY tx_id, pay_seq, pay_ts
),
turns AS (
    SELECT tx_id, turn, pay_seq, fitting[1] AS receipt_seq, []::BIGINT[] AS taken_before
    FROM choices
    WHERE turn = 1
    UNION ALL
    SELECT c.tx_id, c.turn, c.pay_seq,
           list_filter(c.fitting, lambda r: NOT list_contains(t.taken, r))[1], t.taken
    FROM (SELECT *, list_append(taken_before, receipt_seq) AS taken FROM turns) t
    JOIN choices c ON c.tx_id = t.tx_id AND c.turn = t.turn + 1
)
SELECT CASE WHEN r.seq IS NULL THEN 'unmatched_pay'
            WHEN p.seq IS NULL THEN 'unmatched_receipt'
            ELSE 'matched' END AS status,
       coalesce(p.tx_id, r.tx_id) AS tx_id, p.seq AS pay_seq, p.order_id, r.seq AS receipt_seq
FROM payments p
LEFT JOIN turns t ON t.pay_seq = p.seq
FULL JOIN receipts r ON r.seq = t.receipt_seq
