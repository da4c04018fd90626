SELECT min(ingestion_id) AS ingestion_id, * EXCLUDE (ingestion_id) FROM readings GROUP BY ALL
