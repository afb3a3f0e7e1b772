-- The complete clicks of a table named clicks, numbered per user, ad and day at UTC+8.
SELECT seq, user_id, ad_id, province, city, ts, (ts + INTERVAL 8 HOUR)::DATE AS click_day,
       row_number() OVER (PARTITION BY user_id, ad_id, click_day ORDER BY ts, seq) AS click_no
FROM clicks
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL
