-- uses: timed_app_events
WITH kept AS (SELECT * FROM timed_app_events WHERE behavior IS DISTINCT FROM 'uninstall'),
-- Every window end on the day of an event and on the next, with no weight of its own.
moments AS (
    SELECT channel, behavior, midnight + unnest(range(17280)) * INTERVAL 5 SECOND AS ts, 0 AS weight
    FROM (SELECT DISTINCT channel, behavior, ts::DATE + unnest([0, 1]) AS midnight FROM kept)
    UNION ALL
    SELECT channel, behavior, ts, 1 FROM kept
)
SELECT ts - INTERVAL 24 HOUR AS window_start, ts AS window_end, channel, behavior,
       (sum(weight) OVER (
           PARTITION BY channel, behavior ORDER BY ts
           RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
       ))::BIGINT AS cnt
FROM moments
QUALIFY weight = 0 AND cnt > 0
