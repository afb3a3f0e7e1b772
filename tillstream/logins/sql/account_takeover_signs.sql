-- uses: known_logins
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS n,
           row_number() OVER (PARTITION BY user_id, ip, event_type ORDER BY ts, seq) = 1 AS is_first
    FROM known_logins
),
counted AS (
    SELECT *, n - 1 - lag(n, 1, 0) OVER (PARTITION BY user_id ORDER BY n) AS fail_count
    FROM numbered
    WHERE NOT failed
)
SELECT c.seq, c.user_id, c.ip, c.ts, c.fail_count, opening.ts AS first_fail_ts,
       if(c.ip IS NULL, NULL, c.is_first) AS new_ip
FROM counted c
JOIN numbered opening ON opening.user_id = c.user_id AND opening.n = c.n - c.fail_count
WHERE c.event_type = 'success' AND c.fail_count >= 3
