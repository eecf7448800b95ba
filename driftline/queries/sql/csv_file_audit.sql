SELECT file_name, count(*) AS line_count,
       count(*) FILTER (status IN ('blank', 'header')) AS skipped_lines,
       count(*) FILTER (status = 'accepted') AS accepted_lines,
       count(*) FILTER (status = 'field_count') AS field_count_lines,
       count(*) FILTER (status = 'bad_date') AS bad_date_lines,
       count(*) FILTER (status = 'bad_number') AS bad_number_lines,
       min(line_no) FILTER (status IN ('field_count', 'bad_date', 'bad_number')) AS first_bad_line,
       bool_or(line_no = 1 AND status = 'header') AS has_header
FROM $classified_lines
GROUP BY file_name
