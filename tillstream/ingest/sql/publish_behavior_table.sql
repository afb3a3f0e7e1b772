-- uses: behaviors
SELECT seq, concat_ws(',', user_id, item_id, category_id, coalesce(behavior, ''),
                      epoch_us(ts) // 1000000) AS line
FROM behaviors
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND year(ts) BETWEEN 1970 AND 2099 AND NOT regexp_matches(coalesce(behavior, ''), '[,\r\n]')
