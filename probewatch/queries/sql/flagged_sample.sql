SELECT * EXCLUDE (ingestion_id)
FROM {{dropout_flag}}
WHERE battery_dropout_flag
ORDER BY timestamp_utc, probe_id, battery_v
LIMIT 20
