SELECT concat(probe_id, ',', strftime(timestamp_utc AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'),
              ',', raw_moisture_pct, ',', raw_temp_c, ',', battery_v) AS line_text
FROM readings
