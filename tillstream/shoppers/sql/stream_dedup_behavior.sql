-- uses: behaviors
SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM behaviors WHERE ts IS NOT NULL
