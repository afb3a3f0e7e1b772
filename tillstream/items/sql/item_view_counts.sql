-- uses: windowed_views
SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end, item_id, count(*) AS cnt
FROM windowed_views
GROUP BY window_end, item_id
