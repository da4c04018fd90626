WITH compared AS (
    SELECT file_id, line_no,
           count(r.ingestion_id) > 0 AS known,
           known AND bool_or(l.raw_moisture_pct IS NOT DISTINCT FROM r.raw_moisture_pct
                             AND l.raw_temp_c IS NOT DISTINCT FROM r.raw_temp_c
                             AND l.battery_v = r.battery_v) AS matched
    FROM {{typed_lines}} AS l LEFT JOIN readings AS r USING (probe_id, timestamp_utc)
    WHERE reason IS NULL
    GROUP BY file_id, line_no
)
SELECT file_id,
       count(line_no) AS good_lines,
       count(*) FILTER (matched) AS matched_lines,
       count(*) FILTER (known AND NOT matched) AS differing_lines,
       count(*) FILTER (NOT known) AS new_lines
FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN compared USING (file_id)
GROUP BY file_id
