-- Every feed line with its typed fields, and the reason if it is malformed.
WITH layouts(feed, names) AS (
    VALUES ('behavior', ['user_id', 'item_id', 'category_id', 'behavior', 'ts']),
           ('ad_click', ['user_id', 'ad_id', 'province', 'city', 'ts']),
           ('login', ['user_id', 'ip', 'event_type', 'ts']),
           ('order', ['order_id', 'event_type', 'tx_id', 'ts']),
           ('receipt', ['tx_id', 'pay_channel', 'ts'])
),
split AS (
    SELECT *,
           [nullif(f, '') FOR f IN string_split(line, ',')] AS texts,
           [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS BIGINT), NULL)
            FOR f IN string_split(line, ',')] AS numbers
    FROM feed_lines LEFT JOIN layouts USING (feed)
),
typed AS (
    SELECT *,
           numbers[list_position(names, 'ts')] AS seconds,
           numbers[list_position(names, 'user_id')] AS user_id,
           numbers[list_position(names, 'item_id')] AS item_id,
           try_cast(numbers[list_position(names, 'category_id')] AS INTEGER) AS category_id,
           texts[list_position(names, 'behavior')] AS behavior,
           numbers[list_position(names, 'ad_id')] AS ad_id,
           texts[list_position(names, 'province')] AS province,
           texts[list_position(names, 'city')] AS city,
           texts[list_position(names, 'ip')] AS ip,
           texts[list_position(names, 'event_type')] AS event_type,
           numbers[list_position(names, 'order_id')] AS order_id,
           texts[list_position(names, 'tx_id')] AS tx_id,
           texts[list_position(names, 'pay_channel')] AS pay_channel
    FROM split
)
SELECT * EXCLUDE (names, texts, numbers, seconds),
       make_timestamp(if(seconds BETWEEN 0 AND 4102444799, seconds, NULL) * 1000000) AS ts,
       CASE WHEN names IS NULL THEN 'unknown_feed'
            WHEN len(texts) < len(names) THEN 'too_few_fields'
            WHEN (list_contains(names, 'user_id') AND user_id IS NULL)
              OR (list_contains(names, 'item_id') AND item_id IS NULL)
              OR (list_contains(names, 'category_id') AND category_id IS NULL)
              OR (list_contains(names, 'ad_id') AND ad_id IS NULL)
              OR (list_contains(names, 'order_id') AND order_id IS NULL) THEN 'bad_id'
            WHEN ts IS NULL THEN 'bad_time' END AS reason
FROM typed
