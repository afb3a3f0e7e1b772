-- uses: timed_views
WITH visits AS (
    SELECT DISTINCT user_id, ts::DATE AS seen,
           min(ts::DATE) OVER (PARTITION BY user_id) AS first_seen
    FROM timed_views
    WHERE user_id IS NOT NULL
)
SELECT view_day, count(DISTINCT user_id) FILTER (seen = view_day) AS daily_uv,
       count(DISTINCT user_id) FILTER (first_seen = view_day) AS new_uv,
       count(DISTINCT user_id) AS weekly_uv
FROM (SELECT DISTINCT seen AS view_day FROM visits)
JOIN visits ON seen BETWEEN view_day - 6 AND view_day
GROUP BY view_day
