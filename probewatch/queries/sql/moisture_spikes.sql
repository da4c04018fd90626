SELECT ingestion_id, probe_id, timestamp_utc, raw_moisture_pct,
       quantile_disc(raw_moisture_pct, 0.5) OVER nearby AS local_median
FROM readings
WHERE raw_moisture_pct BETWEEN 0 AND 100
WINDOW nearby AS (PARTITION BY probe_id ORDER BY timestamp_utc, ingestion_id
                  ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
QUALIFY count(*) OVER nearby = 7 AND abs(raw_moisture_pct - local_median) > 10
