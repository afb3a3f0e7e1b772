-- uses: timed_clicks as clicks, numbered_clicks
SELECT ad_id, click_day, count(*) AS total_clicks, count(DISTINCT user_id) AS clickers,
       count(*) FILTER (click_no > 100) AS dropped_clicks,
       count(*) FILTER (click_no = 101) AS blacklisted,
       dropped_clicks / total_clicks AS dropped_share
FROM numbered_clicks
GROUP BY ad_id, click_day
