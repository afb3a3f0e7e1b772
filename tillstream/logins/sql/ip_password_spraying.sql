-- uses: known_logins
SELECT ip, window_end, count(DISTINCT user_id) AS accounts, count(*) AS fail_count
FROM (
    SELECT *, date_trunc('minute', ts) + unnest(range(1, 11)) * INTERVAL 1 MINUTE AS window_end
    FROM known_logins
    WHERE failed AND ip <> ''
)
GROUP BY ip, window_end
HAVING accounts >= 10
