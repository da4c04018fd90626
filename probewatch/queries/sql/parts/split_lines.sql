-- Every line with its cleaned fields.
SELECT *,
       line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       NOT is_header AND trim(line_text, ' ') <> '' AS is_data,
       [nullif(trim(if(f LIKE '"%"', f[2:-2], f), ' '), '')
        FOR f IN regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1)] AS fields
FROM csv_lines
