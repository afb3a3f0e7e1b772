-- uses: feed_logins as logins, failure_bursts
SELECT *, concat('login fail in 2s for', fail_count, 'times') AS msg FROM failure_bursts
