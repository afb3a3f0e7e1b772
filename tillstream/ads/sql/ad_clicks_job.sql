-- uses: feed_events as clicks, province_counts
SELECT * FROM province_counts
