SELECT file_id, line_no, line_text, reason, bad_column FROM {{typed_lines}} WHERE reason IS NOT NULL
