-- uses: feed_logins as logins, failure_triples
SELECT *, 'login fail' AS msg FROM failure_triples
