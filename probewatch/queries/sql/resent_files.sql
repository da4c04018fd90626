SELECT file_id,
       count(*) FILTER (is_data) AS data_lines,
       min(file_id) OVER (PARTITION BY list(line_text ORDER BY line_no) FILTER (is_data))
           AS first_file_id,
       first_file_id <> file_id AS is_resend
FROM {{split_lines}}
GROUP BY file_id
