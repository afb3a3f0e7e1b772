-- uses: corrected_url_counts
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rn,
       url, cnt
FROM corrected_url_counts
QUALIFY rn <= 3
