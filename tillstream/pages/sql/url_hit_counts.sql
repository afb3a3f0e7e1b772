-- uses: windowed_hits
SELECT window_end, url, count(*) AS cnt FROM windowed_hits GROUP BY window_end, url
