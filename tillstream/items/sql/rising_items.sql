-- uses: item_view_counts
WITH gains AS (
    SELECT later.window_end, later.item_id, later.cnt, coalesce(earlier.cnt, 0) AS previous_cnt,
           later.cnt - previous_cnt AS gain
    FROM item_view_counts later
    LEFT JOIN item_view_counts earlier
           ON earlier.item_id = later.item_id AND earlier.window_end = later.window_start
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id) AS rn,
       item_id, cnt, previous_cnt, gain
FROM gains
WHERE gain > 0
QUALIFY rn <= 5
