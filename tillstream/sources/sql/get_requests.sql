-- The timed GET requests, each with the watermark that earlier requests of any method left.
SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 1 SECOND AS watermark
FROM (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM page_requests)
QUALIFY http_method = 'GET' AND ts IS NOT NULL
