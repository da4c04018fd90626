WITH files AS (
    SELECT file_id,
           count(line_no) AS data_lines,
           count(reason) AS bad_lines,
           nullif(if(bad_lines = 0, data_lines, 0), 0) AS loaded
    FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN {{typed_lines}} USING (file_id)
    GROUP BY file_id
), numbered AS (
    SELECT *,
           (SELECT coalesce(max(ingestion_id), 0) FROM readings)
               + sum(loaded) OVER (ORDER BY file_id) - loaded AS ids_before
    FROM files
)
SELECT file_id, if(bad_lines = 0, 'loaded', 'refused') AS status, data_lines, bad_lines,
       (ids_before + 1)::BIGINT AS first_id, (ids_before + loaded)::BIGINT AS last_id
FROM numbered
