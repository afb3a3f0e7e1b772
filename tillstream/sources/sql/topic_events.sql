-- The well-formed records of the behavior topic, each once.
WITH split AS (
    SELECT DISTINCT topic_partition, topic_offset, string_split(try(decode(payload)), ',') AS texts
    FROM behavior_topic
),
numbered AS (
    SELECT *, [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS BIGINT), NULL)
               FOR f IN texts] AS numbers
    FROM split
)
SELECT topic_partition, topic_offset, numbers[1] AS user_id, numbers[2] AS item_id,
       try_cast(numbers[3] AS INTEGER) AS category_id, nullif(texts[4], '') AS behavior,
       make_timestamp(numbers[5] * 1000000) AS ts
FROM numbered
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND numbers[5] BETWEEN 0 AND 4102444799
