-- uses: known_logins
SELECT user_id, seq AS first_seq, lead(seq) OVER arrival AS last_seq, ts AS first_fail_ts,
       lead(ts) OVER arrival AS last_fail_ts, 'login fail 2 times in 2s' AS msg
FROM known_logins
WINDOW arrival AS (PARTITION BY user_id ORDER BY seq)
QUALIFY failed AND lead(failed) OVER arrival AND last_fail_ts < ts + INTERVAL 2 SECOND
