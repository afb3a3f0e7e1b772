WITH steps AS (
    SELECT *, row_number() OVER (ORDER BY ts, seq) AS n
    FROM behavior_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
)
SELECT v.item_id, count(DISTINCT v.user_id) AS viewers, count(DISTINCT c.user_id) AS carters,
       count(DISTINCT b.user_id) AS buyers
FROM steps v
LEFT JOIN steps c
       ON c.user_id = v.user_id AND c.item_id = v.item_id AND c.behavior = 'cart' AND c.n > v.n
LEFT JOIN steps b
       ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.behavior = 'buy' AND b.n > c.n
WHERE v.behavior = 'pv'
GROUP BY v.item_id
