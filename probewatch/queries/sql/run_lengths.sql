SELECT probe_id, temp_run_id, raw_temp_c, temp_run_length,
       min(timestamp_utc) AS run_start, max(timestamp_utc) AS run_end
FROM {{attach_run_length}}
WHERE temp_run_length > 0
GROUP BY ALL
