SELECT readings.*, frozen AS frozen_temp_flag
FROM readings JOIN {{flagged}} USING (ingestion_id)
