-- uses: timed_views as counted_views, item_ranking
SELECT * FROM item_ranking
