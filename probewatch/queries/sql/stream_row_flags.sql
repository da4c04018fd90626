SELECT ingestion_id, probe_id, timestamp_utc, raw_moisture_pct, raw_temp_c, battery_v, farm_id,
       trusted_moisture AS clean_moisture_pct,
       invalid AS invalid_moisture_flag,
       dropout AS battery_dropout_flag
FROM {{flagged}} LEFT JOIN probes USING (probe_id)
