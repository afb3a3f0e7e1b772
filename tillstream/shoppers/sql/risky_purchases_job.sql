-- uses: feed_events as clicks, numbered_clicks, feed_logins as logins, failure_triples, feed_events
WITH warnings AS (
    SELECT user_id, ts, 'click' AS kind FROM numbered_clicks WHERE click_no = 101
    UNION ALL
    SELECT user_id, last_fail_ts, 'login' FROM failure_triples
)
SELECT p.seq, p.user_id, p.item_id, p.ts,
       count(*) FILTER (kind = 'click') AS click_warnings,
       count(*) FILTER (kind = 'login') AS login_warnings,
       max(w.ts) AS last_warning_ts
FROM feed_events p
JOIN warnings w ON w.user_id = p.user_id AND w.ts BETWEEN p.ts - INTERVAL 24 HOUR AND p.ts
WHERE p.behavior = 'buy'
GROUP BY ALL
