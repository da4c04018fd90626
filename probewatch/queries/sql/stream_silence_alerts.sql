SELECT probe_id, timestamp_utc AS last_seen, last_seen + INTERVAL 2 HOUR AS alert_time,
       lead(timestamp_utc) OVER (PARTITION BY probe_id ORDER BY timestamp_utc) AS resumed_at
FROM (SELECT DISTINCT probe_id, timestamp_utc FROM readings)
QUALIFY coalesce(resumed_at, max(timestamp_utc) OVER ()) > alert_time
