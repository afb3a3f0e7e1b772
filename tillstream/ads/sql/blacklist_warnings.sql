-- uses: timed_clicks as clicks, numbered_clicks
SELECT user_id, ad_id, click_day, ts, 'Click ad over100times today.' AS msg
FROM numbered_clicks
WHERE click_no = 101
