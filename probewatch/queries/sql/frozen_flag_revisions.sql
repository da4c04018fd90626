WITH appended AS (
    FROM readings
    UNION ALL BY NAME
    SELECT * REPLACE (ingestion_id + (SELECT max(ingestion_id) FROM readings) AS ingestion_id)
    FROM {{csv_load}}
)
SELECT ingestion_id, was.probe_id, was.timestamp_utc, was.raw_temp_c, now.frozen AS frozen_after
FROM {{flagged}} AS was
JOIN (WITH readings AS (FROM appended) FROM {{flagged}}) AS now USING (ingestion_id)
WHERE was.frozen <> now.frozen
