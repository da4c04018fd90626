-- Every data line converted by position, with the leftmost problem of a bad one.
WITH cells AS (
    SELECT *,
           CASE position WHEN 1 THEN whole IS NOT NULL
                         WHEN 2 THEN instant IS NOT NULL
                         ELSE coalesce(abs(rounded) < if(position = 5, 100, 1000), false)
           END AND field_count = 5 AS converts,
           CASE WHEN field_count <> 5 THEN 'field_count'
                WHEN converts OR (text IS NULL AND position IN (3, 4)) THEN NULL
                WHEN text IS NULL THEN 'missing'
                WHEN position = 1 AND integer_text IS NOT NULL THEN 'overflow'
                WHEN position > 2 AND number_text IS NOT NULL THEN 'overflow'
                ELSE 'malformed'
           END AS problem
    FROM {{line_cells}}
    WHERE is_data
)
SELECT file_id, line_no, line_text, field_count::INT AS field_count,
       max(whole) FILTER (position = 1 AND converts) AS probe_id,
       max(instant) FILTER (position = 2 AND converts) AS timestamp_utc,
       (max(rounded) FILTER (position = 3 AND converts))::DECIMAL(5, 2) AS raw_moisture_pct,
       (max(rounded) FILTER (position = 4 AND converts))::DECIMAL(5, 2) AS raw_temp_c,
       (max(rounded) FILTER (position = 5 AND converts))::DECIMAL(4, 2) AS battery_v,
       if(field_count = 5, count(text) FILTER (NOT converts), NULL)::INT AS failed_fields,
       arg_min(problem, position) AS reason,
       ['probe_id', 'timestamp_utc', 'raw_moisture_pct', 'raw_temp_c', 'battery_v']
           [min(position) FILTER (problem <> 'field_count')] AS bad_column
FROM cells
GROUP BY file_id, line_no, line_text, field_count
