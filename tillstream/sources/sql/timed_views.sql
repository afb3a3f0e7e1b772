-- The views among the behavior events that have a time.
-- uses: behaviors
SELECT * FROM behaviors WHERE behavior = 'pv' AND ts IS NOT NULL
