SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS row_no,
       * EXCLUDE (file_id, line_no)
FROM {{accepted_lines}}
