-- uses: hot_items_backfill
SELECT window_end,
       'Window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
           || string_agg(concat('NO', rn, ': ', chr(9), 'item = ', item_id, chr(9), 'views = ', cnt,
                                chr(10)), '' ORDER BY rn)
           || chr(10) || repeat('=', 46) || chr(10) || chr(10) AS report
FROM hot_items_backfill
GROUP BY window_end
