-- uses: hourly_views
WITH leaders AS (
    SELECT window_end, item_id AS top_item_id, count(*) AS top_item_views
    FROM hourly_views
    WHERE item_id IS NOT NULL
    GROUP BY window_end, item_id
    QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, item_id) = 1
)
SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv, top_item_id, top_item_views
FROM hourly_views LEFT JOIN leaders USING (window_end)
GROUP BY ALL
