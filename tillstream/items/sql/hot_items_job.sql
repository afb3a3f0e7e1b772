-- uses: topic_events as counted_views, item_ranking
SELECT * FROM item_ranking
