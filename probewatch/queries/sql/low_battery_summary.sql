SELECT probe_id,
       count(*) AS low_battery_rows,
       low_battery_rows - count(raw_moisture_pct) AS missing_moisture_rows,
       low_battery_rows - count(raw_temp_c) AS missing_temp_rows,
       min(timestamp_utc) AS dropout_start, max(timestamp_utc) AS dropout_end,
       min(battery_v) AS min_battery_v, max(battery_v) AS max_battery_v
FROM readings
WHERE battery_v < 2.8
GROUP BY probe_id
ORDER BY probe_id
