-- uses: hourly_views
WITH counts AS (
    SELECT category_id, window_end, count(*) AS pv
    FROM hourly_views
    WHERE category_id IS NOT NULL
    GROUP BY ALL
)
SELECT c.category_id, c.window_end, c.pv, median(earlier.pv) AS usual_pv,
       coalesce(c.pv >= 3 * usual_pv, false) AS is_spike
FROM counts c
LEFT JOIN counts earlier
       ON earlier.category_id = c.category_id AND hour(earlier.window_end) = hour(c.window_end)
      AND earlier.window_end >= c.window_end - INTERVAL 7 DAY AND earlier.window_end < c.window_end
GROUP BY c.category_id, c.window_end, c.pv
