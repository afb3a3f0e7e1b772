-- uses: behaviors, capped_ad_clicks
SELECT b.seq AS buy_seq, b.user_id, b.item_id, b.ts AS buy_ts,
       c.seq AS click_seq, c.ad_id, c.ts AS click_ts
FROM behaviors b
LEFT JOIN capped_ad_clicks c
       ON c.user_id = b.user_id AND c.ts BETWEEN b.ts - INTERVAL 24 HOUR AND b.ts
WHERE b.behavior = 'buy' AND b.user_id IS NOT NULL AND b.ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.ts DESC, c.seq DESC) = 1
