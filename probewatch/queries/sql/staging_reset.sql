WITH staged AS (
    SELECT count(*) AS n, min(ingestion_id) AS lo, max(ingestion_id) AS hi FROM readings
)
SELECT *,
       'ingestion_id,probe_id,timestamp_utc,raw_moisture_pct,raw_temp_c,battery_v' AS column_names
FROM (SELECT 'filled', n, lo, hi, true FROM staged
      UNION ALL
      SELECT 'reset', 0, NULL, NULL, false
      UNION ALL
      SELECT 'reloaded', n, if(n > 0, 1, NULL), nullif(n, 0), false FROM staged)
     AS stages(stage, row_count, min_id, max_id, view_exists)
