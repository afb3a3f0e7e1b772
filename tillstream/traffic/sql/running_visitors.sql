-- uses: hourly_views
WITH first_views AS (
    SELECT * FROM hourly_views
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY window_end, user_id ORDER BY ts, seq) = 1
)
SELECT window_end, user_id, ts, row_number() OVER (PARTITION BY window_end ORDER BY ts, seq) AS uv
FROM first_views
