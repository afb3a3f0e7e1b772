WITH bought AS (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS buyers
    FROM behavior_events
    WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY user_id, item_id
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS both_buyers,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) / a.buyers * (SELECT count(DISTINCT user_id) FROM bought) / b.buyers AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.buyers, b.buyers
HAVING count(*) >= 2
