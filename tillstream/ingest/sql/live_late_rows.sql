-- uses: feed_events
WITH jobs(job, feed, size, slide, drops) AS (VALUES
    ('hot_items_sql', 'behavior', 3600, 300, false), ('page_views', 'behavior', 3600, 3600, false),
    ('unique_visitors', 'behavior', 3600, 3600, false), ('ad_clicks', 'ad_click', 3600, 5, false),
    ('bitmap_visitors', 'behavior', 3600, 3600, false), ('login_burst', 'login', NULL, NULL, false),
    ('login_pair', 'login', NULL, NULL, false), ('login_triple', 'login', NULL, NULL, true),
    ('order_status', 'order', NULL, NULL, false), ('order_timeout', 'order', NULL, NULL, true),
    ('payment_reconcile', 'payments', NULL, NULL, false), ('payment_match', 'payments', NULL, NULL, true)
),
clocked AS (
    SELECT *, max(ts) OVER (PARTITION BY feed ORDER BY seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock,
           max(ts) FILTER (feed = 'order') OVER earlier AS order_clock,
           max(ts) FILTER (feed = 'receipt') OVER earlier AS receipt_clock
    FROM feed_events
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
lines AS (
    SELECT feed, seq, ts, clock FROM clocked WHERE feed != 'behavior' OR behavior = 'pv'
    UNION ALL
    SELECT 'payments', seq, ts, least(order_clock, receipt_clock)
    FROM clocked
    WHERE (feed = 'receipt' OR feed = 'order' AND event_type = 'pay')
      AND order_clock IS NOT NULL AND receipt_clock IS NOT NULL
)
SELECT job, seq, ts, clock,
       CASE WHEN size IS NOT NULL
            THEN greatest((epoch(ts)::BIGINT + size) // slide - epoch(clock)::BIGINT // slide, 0)
       END AS open_windows,
       drops OR open_windows IS NOT DISTINCT FROM 0 AS dropped
FROM lines JOIN jobs USING (feed)
WHERE epoch(clock) - epoch(ts) >= if(feed = 'login', 3, 1)
