WITH logs AS (
    SELECT 'behavior_events' AS log_name, seq, ts FROM behavior_events
    UNION ALL SELECT 'page_requests', seq, ts FROM page_requests
    UNION ALL SELECT 'ad_clicks', seq, ts FROM ad_clicks
    UNION ALL SELECT 'login_events', seq, ts FROM login_events
    UNION ALL SELECT 'order_events', seq, ts FROM order_events
    UNION ALL SELECT 'receipt_events', seq, ts FROM receipt_events
),
lags AS (
    SELECT log_name,
           max(epoch_us(ts)) OVER (PARTITION BY log_name ORDER BY seq) - epoch_us(ts) AS us
    FROM logs
    WHERE ts IS NOT NULL
)
SELECT log_name, count(*) AS timed_rows, count(*) FILTER (us > 0) AS out_of_order,
       count(*) FILTER (us > 1000000) AS over_1s, count(*) FILTER (us > 3000000) AS over_3s,
       count(*) FILTER (us > 61000000) AS over_61s, max(us) // 1000 AS max_lag_ms
FROM lags
GROUP BY log_name
