-- uses: parsed_lines
SELECT feed, file_name, count(*) AS line_count, count(reason) AS bad_lines,
       min(seq) FILTER (reason IS NOT NULL) AS first_bad_seq,
       if(bad_lines = 0, 'loaded', 'failed') AS status,
       if(bad_lines = 0, line_count, 0) AS loaded_rows
FROM parsed_lines
GROUP BY feed, file_name
