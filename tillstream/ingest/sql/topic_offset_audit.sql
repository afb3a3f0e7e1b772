WITH offsets AS (
    SELECT topic_partition, topic_offset, count(*) AS copies,
           topic_offset - 1 - lag(topic_offset, 1, topic_offset - 1)
               OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS gap
    FROM behavior_topic
    GROUP BY topic_partition, topic_offset
)
SELECT topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       count(*) AS records, sum(copies - 1)::BIGINT AS redelivered,
       last_offset - first_offset + 1 - records AS missing,
       count(*) FILTER (gap > 0) AS gaps, max(gap) AS longest_gap
FROM offsets
GROUP BY topic_partition
