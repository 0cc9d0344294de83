-- Each listing file's lines by verdict, and whether a strict load accepts it.
SELECT file_name,
       count(*) FILTER (verdict = 'good') AS good_lines,
       count(*) FILTER (verdict = 'bad') AS bad_lines,
       count(*) FILTER (verdict = 'blank') AS blank_lines,
       bad_lines = 0 AS accepted,
       CASE WHEN accepted THEN good_lines ELSE 0 END AS loaded_rows,
       arg_min(line_text, line_id) FILTER (verdict = 'bad') AS first_bad_line
FROM decoded_listing_lines
GROUP BY file_name
