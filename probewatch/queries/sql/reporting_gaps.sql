SELECT probe_id,
       timestamp_utc AS gap_start,
       lead(timestamp_utc) OVER (PARTITION BY probe_id ORDER BY timestamp_utc) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 600000000 - 1 AS missed_readings,
       min(battery_v) < 2.8 AS low_battery_before
FROM readings
GROUP BY probe_id, timestamp_utc
QUALIFY gap_end > gap_start + INTERVAL 30 MINUTE
