-- The five most viewed items per sliding hour of a table named counted_views.
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, item_id) AS rn,
       item_id, count(*) AS cnt
FROM (
    SELECT item_id, time_bucket(INTERVAL 5 MINUTE, ts)
                        + unnest(range(1, 13)) * INTERVAL 5 MINUTE AS window_end
    FROM counted_views
    WHERE behavior = 'pv' AND item_id IS NOT NULL
)
GROUP BY window_end, item_id
QUALIFY rn <= 5
