SELECT * EXCLUDE (ingestion_id) FROM {{clean_table_incremental}}
