-- uses: windowed_hits
SELECT seq, window_end, url, count(*) OVER (PARTITION BY window_end, url ORDER BY seq) AS cnt
FROM windowed_hits
QUALIFY watermark >= window_end AND watermark < window_end + INTERVAL 60 SECOND
