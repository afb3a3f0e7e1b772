-- Each stored view of an item, once for each of its twelve windows.
-- uses: timed_views
SELECT user_id, item_id, category_id,
       time_bucket(INTERVAL 5 MINUTE, ts) + unnest(range(1, 13)) * INTERVAL 5 MINUTE AS window_end
FROM timed_views
WHERE item_id IS NOT NULL
