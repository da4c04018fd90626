WITH cells AS {{line_cells}}
SELECT header.file_id,
       header.position::INT AS position,
       header.text AS column_name,
       CASE count(cell.text) WHEN 0 THEN 'empty'
                             WHEN count(cell.whole) THEN 'integer'
                             WHEN count(cell.number_text) THEN 'number'
                             WHEN count(cell.instant) THEN 'time'
                             ELSE 'string'
       END AS inferred_type,
       count(cell.line_no) - count(cell.text) AS null_count,
       count(cell.text) AS value_count,
       if(inferred_type IN ('integer', 'number'), min(cell.unrounded), NULL) AS min_value,
       if(inferred_type IN ('integer', 'number'), max(cell.unrounded), NULL) AS max_value
FROM (FROM cells WHERE is_header) AS header
LEFT JOIN (FROM cells WHERE is_data) AS cell USING (file_id, field_count, position)
GROUP BY header.file_id, header.position, header.text
