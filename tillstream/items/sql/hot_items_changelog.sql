-- uses: parsed_lines
WITH counted AS (
    SELECT file_name, item_id, time_bucket(INTERVAL 5 MINUTE, ts)
                                   + unnest(range(1, 13)) * INTERVAL 5 MINUTE AS window_end
    FROM parsed_lines
    WHERE reason IS NULL AND behavior = 'pv'
),
-- The counts of each window that a file touches, just before that file and just after it.
counts AS (
    SELECT f.file_name, is_add, window_end, item_id, count(*) AS cnt
    FROM (SELECT DISTINCT file_name, window_end, unnest([false, true]) AS is_add FROM counted) f
    JOIN counted USING (window_end)
    WHERE counted.file_name < f.file_name OR (is_add AND counted.file_name = f.file_name)
    GROUP BY ALL
),
rankings AS (
    SELECT file_name, is_add, window_end,
           row_number() OVER (PARTITION BY file_name, is_add, window_end
                              ORDER BY cnt DESC, item_id) AS rn,
           item_id, cnt
    FROM counts
    QUALIFY rn <= 5
)
SELECT * FROM rankings
QUALIFY count(*) OVER (PARTITION BY file_name, window_end, rn, item_id, cnt) = 1
