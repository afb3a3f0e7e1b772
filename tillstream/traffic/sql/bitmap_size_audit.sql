-- uses: hourly_views
SELECT window_end, bits, count(DISTINCT user_id) AS uv,
       count(DISTINCT list_reduce([ascii(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')],
                                  lambda h, code: (h * 61 + code) % bits) % bits) AS bitmap_uv,
       uv - bitmap_uv AS missed
FROM (SELECT *, 1::BIGINT << unnest([6, 12, 18, 24, 29]) AS bits FROM hourly_views)
WHERE user_id IS NOT NULL
GROUP BY window_end, bits
