-- uses: feed_logins as logins, failure_pairs
SELECT *, 'login fail 2 times in 2s' AS msg FROM failure_pairs
