-- uses: url_hit_counts
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rn,
       url, cnt
FROM url_hit_counts
WHERE NOT ends_with(url, '.css') AND NOT ends_with(url, '.js')
QUALIFY rn <= 3
