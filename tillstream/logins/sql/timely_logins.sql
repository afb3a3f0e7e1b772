-- The logins that no earlier arrival is three seconds or more ahead of.
-- uses: known_logins
SELECT * FROM known_logins QUALIFY max(ts) OVER (ORDER BY seq) < ts + INTERVAL 3 SECOND
