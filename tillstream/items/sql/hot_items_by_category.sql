-- uses: windowed_views
SELECT window_end, category_id, row_number() OVER (cell ORDER BY count(*) DESC, item_id) AS rn,
       item_id, count(*) AS cnt, count(*) / sum(count(*)) OVER cell AS view_share
FROM windowed_views
GROUP BY window_end, category_id, item_id
WINDOW cell AS (PARTITION BY window_end, category_id)
QUALIFY rn <= 5
