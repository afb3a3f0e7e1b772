-- uses: parsed_lines
SELECT seq, feed, file_name, line, reason FROM parsed_lines WHERE reason IS NOT NULL
