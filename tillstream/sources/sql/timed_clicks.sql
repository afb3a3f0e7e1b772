-- The ad clicks that have a time, in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM ad_clicks WHERE ts IS NOT NULL
