-- The cases of the order feed, found by following each order from one opening line to the next.
-- uses: feed_events
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT order_id, seq, event_type, ts,
           row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS place,
           ts + to_seconds(if(event_type = 'create', 960, 60)) AS expiry
    FROM feed_events
    WHERE feed = 'order' AND event_type IN ('create', 'pay')
),
if_opening AS MATERIALIZED (
    SELECT a.order_id, a.seq, a.event_type, a.ts, a.place,
           min(b.ts) FILTER (b.event_type != a.event_type) AS other_ts,
           1 + coalesce(min(b.place) FILTER (b.event_type != a.event_type), max(b.place)) AS next_place
    FROM lines a JOIN lines b ON b.order_id = a.order_id AND b.place >= a.place AND b.ts <= a.expiry
    GROUP BY ALL
),
openings AS (
    SELECT * FROM if_opening WHERE place = 1
    UNION ALL
    SELECT n.* FROM openings o JOIN if_opening n ON n.order_id = o.order_id AND n.place = o.next_place
)
SELECT order_id, seq AS first_seq,
       if(event_type = 'create', ts, other_ts) AS create_ts,
       if(event_type = 'pay', ts, other_ts) AS pay_ts
FROM openings
