WITH patched_readings AS {{patch_readings}}
SELECT probe_id,
       was.invalid_moisture_rows AS invalid_before, now.invalid_moisture_rows AS invalid_after,
       was.battery_dropout_rows AS dropout_before, now.battery_dropout_rows AS dropout_after,
       was.frozen_temp_rows AS frozen_before, now.frozen_temp_rows AS frozen_after
FROM {{probe_counts}} AS was
JOIN (WITH readings AS (FROM patched_readings) FROM {{probe_counts}}) AS now USING (probe_id)
WHERE probe_id IN (SELECT probe_id FROM reading_patches)
