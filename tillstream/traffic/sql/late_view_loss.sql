-- uses: behaviors
WITH marked AS (
    SELECT *, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
           max(ts) OVER (ORDER BY seq) < window_end AS on_time
    FROM behaviors
)
SELECT window_end, count(*) AS pv, count(*) FILTER (on_time) AS pv_on_time,
       count(DISTINCT user_id) AS uv, count(DISTINCT user_id) FILTER (on_time) AS uv_on_time
FROM marked
WHERE behavior = 'pv' AND ts IS NOT NULL
GROUP BY window_end
