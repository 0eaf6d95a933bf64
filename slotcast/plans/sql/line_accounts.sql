SELECT file_name, layout, count(*) AS total_lines,
       count(*) FILTER (status = 'header') AS header_lines,
       count(*) FILTER (status = 'blank') AS blank_lines,
       count(*) FILTER (status = 'malformed') AS malformed_lines,
       count(*) FILTER (status = 'bad_value') AS bad_value_lines,
       count(*) FILTER (status = 'good') AS good_lines
FROM {checked_lines}
GROUP BY file_name, layout
