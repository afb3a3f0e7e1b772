WITH steps AS (
    SELECT * FROM app_events WHERE user_id IS NOT NULL AND channel IS NOT NULL AND ts IS NOT NULL
),
first_views AS (
    SELECT * FROM steps
    WHERE behavior = 'view'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, channel) = 1
),
downloads AS (
    SELECT user_id, min(s.ts) AS ts FROM steps s JOIN first_views v USING (user_id)
    WHERE s.behavior = 'download' AND s.ts >= v.ts GROUP BY user_id
),
installs AS (
    SELECT user_id, min(s.ts) AS ts FROM steps s JOIN downloads d USING (user_id)
    WHERE s.behavior = 'install' AND s.ts >= d.ts GROUP BY user_id
),
uninstalls AS (
    SELECT user_id, min(s.ts) AS ts FROM steps s JOIN installs i USING (user_id)
    WHERE s.behavior = 'uninstall' AND s.ts >= i.ts GROUP BY user_id
)
SELECT channel, count(*) AS reached, count(downloads.ts) AS downloaded,
       count(installs.ts) AS installed, count(uninstalls.ts) AS uninstalled
FROM first_views
LEFT JOIN downloads USING (user_id)
LEFT JOIN installs USING (user_id)
LEFT JOIN uninstalls USING (user_id)
GROUP BY channel
