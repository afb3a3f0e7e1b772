-- uses: feed_views
SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT list_reduce([ascii(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')],
                                  lambda h, code: (h * 61 + code) % 536870912)) AS uv
FROM feed_views
GROUP BY window_end
