-- uses: get_requests
WITH steps AS (
    SELECT lag(url) OVER visitor AS from_url, url AS to_url
    FROM get_requests
    WHERE ip IS NOT NULL AND NOT ends_with(url, '.css') AND NOT ends_with(url, '.js')
    WINDOW visitor AS (PARTITION BY ip ORDER BY ts, seq)
    QUALIFY ts <= lag(ts) OVER visitor + INTERVAL 30 MINUTE
)
SELECT from_url, to_url, count(*) AS cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS step_share
FROM steps
GROUP BY from_url, to_url
