-- Each stored hit, once for each of its 120 windows.
-- uses: get_requests
SELECT seq, url, watermark,
       time_bucket(INTERVAL 5 SECOND, ts) + unnest(range(1, 121)) * INTERVAL 5 SECOND AS window_end
FROM get_requests
WHERE url IS NOT NULL
