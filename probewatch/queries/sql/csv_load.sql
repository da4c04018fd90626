SELECT * EXCLUDE (file_id, line_no) FROM {{accepted_lines}}
