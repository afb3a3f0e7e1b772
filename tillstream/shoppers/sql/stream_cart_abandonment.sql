-- uses: behaviors
SELECT c.seq AS cart_seq, c.user_id, c.item_id, c.ts AS cart_ts,
       if(min(b.ts) IS NULL, 'abandoned', 'bought') AS status, min(b.ts) AS buy_ts
FROM behaviors c
LEFT JOIN behaviors b
       ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.behavior = 'buy'
      AND (b.ts, b.seq) > (c.ts, c.seq) AND b.ts < c.ts + INTERVAL 24 HOUR
WHERE c.behavior = 'cart' AND c.user_id IS NOT NULL AND c.item_id IS NOT NULL AND c.ts IS NOT NULL
GROUP BY c.seq, c.user_id, c.item_id, c.ts
