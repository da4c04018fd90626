SELECT * EXCLUDE (temp_run_length) FROM {{attach_run_length}}
