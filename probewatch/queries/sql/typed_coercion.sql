SELECT * EXCLUDE (line_text, reason, bad_column) FROM {{typed_lines}}
