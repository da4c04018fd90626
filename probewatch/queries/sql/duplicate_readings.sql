SELECT probe_id, timestamp_utc,
       count(*) AS copies,
       count(DISTINCT [raw_moisture_pct, raw_temp_c, battery_v]) AS variants,
       count(DISTINCT [raw_temp_c]) > 1 AS temp_conflict,
       min(ingestion_id) AS first_id,
       max(ingestion_id) AS last_id
FROM readings
GROUP BY ALL
HAVING copies > 1
