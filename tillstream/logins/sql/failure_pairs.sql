-- Two adjacent failures under two seconds apart, in a table named logins.
SELECT user_id, seq AS first_seq, ts AS first_fail_ts, lead(ts) OVER in_order AS last_fail_ts
FROM logins
WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, seq)
QUALIFY failed AND lead(failed) OVER in_order AND last_fail_ts < ts + INTERVAL 2 SECOND
