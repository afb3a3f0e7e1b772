-- The timed views with the end of their clock hour.
-- uses: timed_views
SELECT *, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end FROM timed_views
