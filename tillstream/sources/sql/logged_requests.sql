-- The well-formed lines of the web server log, typed.
SELECT seq, nullif(f[1], '') AS ip, nullif(f[2], '') AS user_id,
       try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts,
       nullif(f[6], '') AS http_method, nullif(f[7], '') AS url
FROM (SELECT seq, string_split(line, ' ') AS f FROM access_lines)
WHERE len(f) >= 7 AND year(ts) BETWEEN 1970 AND 2099 AND strftime(ts, '%d/%m/%Y:%H:%M:%S') = f[4]
