SELECT * FROM readings ORDER BY probe_id, timestamp_utc, ingestion_id
