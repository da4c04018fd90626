SELECT inspection_id, ingestion_id, probe_id, timestamp_utc, raw_temp_c
FROM inspections JOIN readings USING (probe_id)
WHERE timestamp_utc BETWEEN window_start AND window_end
ORDER BY inspection_id, timestamp_utc
