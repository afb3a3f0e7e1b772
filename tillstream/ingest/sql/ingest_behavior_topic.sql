-- uses: topic_events
SELECT * FROM topic_events
