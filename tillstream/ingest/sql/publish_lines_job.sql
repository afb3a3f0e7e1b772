SELECT seq, 'hotitems' AS topic, NULL::BLOB AS record_key, encode(line) AS payload
FROM feed_lines
WHERE feed = 'behavior'
