-- uses: windowed_hits
WITH rankings AS (
    SELECT wait, window_end, url, count(*) AS cnt,
           row_number() OVER (PARTITION BY wait, window_end ORDER BY count(*) DESC, url) AS rn
    FROM (SELECT *, unnest([0, 60]) AS wait FROM windowed_hits)
    WHERE watermark IS NULL OR watermark < window_end + wait * INTERVAL 1 SECOND
    GROUP BY wait, window_end, url
    QUALIFY rn <= 3
)
SELECT window_end, rn, early.url AS first_url, early.cnt AS first_cnt,
       settled.url AS final_url, settled.cnt AS final_cnt
FROM (SELECT * FROM rankings WHERE wait = 60) settled
LEFT JOIN (SELECT * FROM rankings WHERE wait = 0) early USING (window_end, rn)
WHERE first_url IS DISTINCT FROM final_url OR first_cnt IS DISTINCT FROM final_cnt
