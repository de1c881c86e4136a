SELECT file_name, count(status) AS data_lines, count(*) FILTER (status = 'malformed') AS malformed_lines,
    count(*) FILTER (status = 'overwide') AS overwide_lines,
    min(line_no) FILTER (status <> 'landed') AS first_bad_line, malformed_lines + overwide_lines = 0 AS accepted,
    if(accepted, data_lines, 0) AS rows_landed
FROM feed_lines LEFT JOIN parsed_feed_lines USING (file_name, line_no)
GROUP BY file_name
