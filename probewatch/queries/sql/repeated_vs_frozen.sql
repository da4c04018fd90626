SELECT probe_id, raw_temp_c,
       count(raw_temp_c) AS repeated_value_count,
       count(DISTINCT run_place) AS run_count,
       max(run_rows) AS longest_run,
       count(*) FILTER (frozen) AS frozen_rows,
       count(*) FILTER (NOT frozen) AS stray_rows
FROM {{flagged}}
GROUP BY ALL
HAVING repeated_value_count >= 12
