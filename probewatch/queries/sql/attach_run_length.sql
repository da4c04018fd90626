SELECT ingestion_id, probe_id, timestamp_utc, raw_temp_c,
       (place = run_place)::INT AS new_temp_run_flag,
       dense_rank() OVER (PARTITION BY probe_id ORDER BY run_place) AS temp_run_id,
       run_rows AS temp_run_length
FROM {{flagged}}
