-- uses: timed_clicks
WITH changes AS (
    SELECT province, time_bucket(INTERVAL 5 SECOND, ts) + wait * INTERVAL 1 SECOND AS window_end,
           sum(delta) AS net
    FROM (SELECT *, unnest([5, 86405]) AS wait, unnest([1, -1]) AS delta FROM timed_clicks)
    GROUP BY ALL
    HAVING net <> 0
)
SELECT province, window_end AS first_window_end,
       lead(window_end) OVER in_order - INTERVAL 5 SECOND AS last_window_end,
       (sum(net) OVER in_order)::BIGINT AS cnt
FROM changes
WINDOW in_order AS (PARTITION BY province ORDER BY window_end)
QUALIFY cnt > 0
