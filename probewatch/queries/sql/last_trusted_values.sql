WITH measures AS {{measures}}
SELECT lost.ingestion_id, metric, probe_id, lost.timestamp_utc,
       good.trusted AS last_value, good.timestamp_utc AS last_value_at
FROM (FROM measures WHERE trusted IS NULL) AS lost
ASOF LEFT JOIN (FROM measures WHERE trusted IS NOT NULL) AS good USING (probe_id, metric, place)
