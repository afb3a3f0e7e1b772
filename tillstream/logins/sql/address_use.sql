-- Which users logged in successfully from which addresses.
SELECT DISTINCT user_id, ip
FROM login_events
WHERE event_type = 'success' AND user_id IS NOT NULL AND ip <> ''
