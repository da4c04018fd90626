SELECT ingestion_id, probe_id, timestamp_utc, raw_moisture_pct,
       trusted_moisture AS clean_moisture_pct, raw_temp_c, battery_v,
       dropout AS battery_dropout_flag, frozen AS frozen_temp_flag
FROM {{flagged}}
