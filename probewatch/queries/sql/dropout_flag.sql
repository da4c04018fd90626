SELECT readings.*, dropout AS battery_dropout_flag
FROM readings JOIN {{flagged}} USING (ingestion_id)
