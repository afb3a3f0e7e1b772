-- uses: known_logins as logins, failure_pairs, failure_triples, failure_bursts
SELECT 'burst' AS kind, * FROM failure_bursts
UNION ALL SELECT 'pair', *, 2 FROM failure_pairs
UNION ALL SELECT 'triple', *, 3 FROM failure_triples
