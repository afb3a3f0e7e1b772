-- The bursts in a table named logins, found by walking through each user's logins one at a time.
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS n FROM logins
),
walk AS (
    SELECT user_id, n, ts, failed, if(failed, {'seq': seq, 'ts': ts}, NULL) AS burst
    FROM numbered
    WHERE n = 1
    UNION ALL
    SELECT l.user_id, l.n, l.ts, l.failed,
           CASE WHEN w.failed AND l.ts <= w.burst.ts + INTERVAL 2 SECOND THEN w.burst
                WHEN l.failed THEN {'seq': l.seq, 'ts': l.ts} END
    FROM walk w JOIN numbered l ON l.user_id = w.user_id AND l.n = w.n + 1
)
SELECT user_id, burst.seq AS first_seq, min(ts) AS first_fail_ts, max(ts) AS last_fail_ts,
       count(*) AS fail_count
FROM walk
WHERE burst IS NOT NULL
GROUP BY user_id, first_seq
HAVING bool_and(failed) AND count(*) >= 2
