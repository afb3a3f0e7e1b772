-- uses: feed_events
WITH RECURSIVE clocked AS MATERIALIZED (
    SELECT *, least(coalesce(max(epoch(ts)) FILTER (feed = 'order') OVER so_far, -1),
                    coalesce(max(epoch(ts)) FILTER (feed = 'receipt') OVER so_far, -1)) AS clock_after
    FROM feed_events
    WHERE feed IN ('order', 'receipt')
    WINDOW so_far AS (ORDER BY seq)
),
arrivals AS MATERIALIZED (
    SELECT *, epoch(ts) + if(feed = 'order', 5, 3) AS deadline,
           if(tx_id IS NOT NULL, lag(seq) OVER (PARTITION BY tx_id ORDER BY seq), NULL) AS previous
    FROM (SELECT *, lag(clock_after) OVER (ORDER BY seq) AS clock FROM clocked)
    WHERE feed = 'receipt' OR event_type = 'pay'
),
-- Each arrival in turn, with the waiting row that it takes.
turns AS (
    SELECT seq, feed, deadline, NULL::BIGINT AS taken FROM arrivals WHERE previous IS NULL
    UNION ALL
    SELECT a.seq, a.feed, a.deadline,
           if(t.taken IS NULL AND t.feed != a.feed AND a.clock <= t.deadline, t.seq, NULL)
    FROM turns t JOIN arrivals a ON a.previous = t.seq
)
SELECT CASE WHEN taken IS NOT NULL THEN 'matched'
            WHEN t.deadline >= (SELECT max(clock_after) FROM clocked)
             AND NOT EXISTS (FROM arrivals n WHERE n.previous = t.seq) THEN 'waiting'
            ELSE if(t.feed = 'order', 'unmatched_pay', 'unmatched_receipt') END AS status,
       coalesce(p.tx_id, r.tx_id) AS tx_id, p.seq AS pay_seq, p.order_id, p.ts AS pay_ts,
       r.seq AS receipt_seq, r.pay_channel, r.ts AS receipt_ts
FROM turns t
LEFT JOIN arrivals p ON p.seq = if(t.feed = 'order', t.seq, taken)
LEFT JOIN arrivals r ON r.seq = if(t.feed = 'receipt', t.seq, taken)
WHERE NOT EXISTS (FROM turns later WHERE later.taken = t.seq)
