SELECT * EXCLUDE (temp_run_id) FROM {{run_ids}}
