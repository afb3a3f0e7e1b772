-- uses: get_requests
SELECT seq, url, ts, watermark,
       CASE WHEN watermark IS NULL OR pane + INTERVAL 5 SECOND > watermark THEN 'on_time'
            WHEN pane + INTERVAL 11 MINUTE <= watermark THEN 'too_late'
            ELSE 'late' END AS status
FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, ts) AS pane FROM get_requests)
