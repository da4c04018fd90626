SELECT probe_id, timestamp_utc AS last_seen, raw_moisture_pct AS last_moisture_pct,
       raw_temp_c AS last_temp_c, battery_v AS last_battery_v,
       total_rows, invalid_moisture_rows, battery_dropout_rows
FROM {{flagged}} JOIN {{probe_counts}} USING (probe_id)
WHERE place = total_rows
