-- The data lines of files without a bad line, numbered in file order.
SELECT file_id, line_no,
       row_number() OVER (ORDER BY file_id, line_no) AS ingestion_id,
       probe_id, timestamp_utc, raw_moisture_pct, raw_temp_c, battery_v
FROM (FROM {{typed_lines}} QUALIFY count(reason) OVER (PARTITION BY file_id) = 0)
