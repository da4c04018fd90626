SELECT * EXCLUDE (flagged_rows) FROM {{probe_counts}} ORDER BY probe_id
