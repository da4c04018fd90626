SELECT *,
       row_number() OVER (ORDER BY probe_id, timestamp_utc DESC, ingestion_id DESC) AS sort_position
FROM readings
