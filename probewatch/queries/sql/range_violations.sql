SELECT probe_id, timestamp_utc, raw_moisture_pct FROM {{flagged}} WHERE invalid ORDER BY ALL
