SELECT *, raw_moisture_pct IS DISTINCT FROM clean_moisture_pct AS invalid_moisture_flag
FROM {{clean_range}}
