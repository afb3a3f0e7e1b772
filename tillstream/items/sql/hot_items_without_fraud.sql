-- uses: windowed_views, blacklist_warnings
WITH counts AS (
    SELECT window_end, item_id, count(blacklist.user_id) AS removed_cnt,
           count(*) - removed_cnt AS cnt
    FROM windowed_views
    LEFT JOIN (SELECT DISTINCT user_id FROM blacklist_warnings) blacklist USING (user_id)
    GROUP BY window_end, item_id
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rn,
       item_id, cnt, removed_cnt
FROM counts
WHERE cnt > 0
QUALIFY rn <= 5
