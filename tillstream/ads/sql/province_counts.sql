-- The billable clicks per province and sliding hour of a table named clicks.
-- uses: numbered_clicks
SELECT window_end, province, count(*) AS cnt
FROM (
    SELECT province, time_bucket(INTERVAL 5 SECOND, ts)
                         + unnest(range(1, 721)) * INTERVAL 5 SECOND AS window_end
    FROM numbered_clicks
    WHERE click_no <= 100
)
GROUP BY window_end, province
