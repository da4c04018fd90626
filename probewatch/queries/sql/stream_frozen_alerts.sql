SELECT ingestion_id, probe_id, raw_temp_c,
       min(timestamp_utc) OVER (PARTITION BY probe_id, run_place) AS run_start,
       timestamp_utc AS alert_time
FROM {{flagged}}
QUALIFY place = run_place + 11
