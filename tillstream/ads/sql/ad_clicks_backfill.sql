-- uses: timed_clicks as clicks, province_counts
SELECT * FROM province_counts
