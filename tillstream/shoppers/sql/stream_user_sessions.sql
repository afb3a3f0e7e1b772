-- uses: behaviors
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS resumes
    FROM behaviors
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
       count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'buy') AS buys
FROM (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
GROUP BY user_id, visit
