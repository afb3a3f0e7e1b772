-- The web log's hits per url and window, without those that came after the window expired.
-- uses: logged_requests
WITH marked AS (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 1 SECOND AS watermark
    FROM logged_requests
),
windowed AS (
    SELECT url, watermark, time_bucket(INTERVAL 5 SECOND, ts)
                               + unnest(range(1, 121)) * INTERVAL 5 SECOND AS window_end
    FROM marked
    WHERE http_method = 'GET' AND url IS NOT NULL
)
SELECT window_end, url, count(*) AS cnt
FROM windowed
WHERE watermark IS NULL OR watermark < window_end + INTERVAL 60 SECOND
GROUP BY window_end, url
