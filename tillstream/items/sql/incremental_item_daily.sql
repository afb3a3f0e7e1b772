-- uses: feed_events
SELECT ts::DATE AS event_day, item_id, count(*) FILTER (behavior = 'pv') AS pv,
       count(DISTINCT user_id) FILTER (behavior = 'pv') AS uv,
       count(*) FILTER (behavior = 'buy') AS buys
FROM feed_events
WHERE behavior IN ('pv', 'buy')
GROUP BY event_day, item_id
