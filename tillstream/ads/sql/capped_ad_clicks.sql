-- uses: timed_clicks as clicks, numbered_clicks
SELECT * FROM numbered_clicks WHERE click_no <= 100
