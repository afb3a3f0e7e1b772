-- uses: feed_views
SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(*) AS pv
FROM feed_views
GROUP BY window_end
