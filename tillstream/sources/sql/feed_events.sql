-- The well-formed lines of all five feeds, typed.
-- uses: parsed_lines
SELECT seq, feed, ts, user_id, item_id, category_id, behavior, ad_id, province, city, ip,
       event_type, order_id, tx_id, pay_channel
FROM parsed_lines
WHERE reason IS NULL
