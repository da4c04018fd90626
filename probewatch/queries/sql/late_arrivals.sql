SELECT probe_id,
       count(*) AS total_rows,
       count(*) FILTER (lateness > 0) AS late_rows,
       count(*) FILTER (lateness > 3600e6) AS over_hour_rows,
       max(lateness) // 1000000 AS max_late_seconds
FROM (SELECT probe_id,
             max(epoch_us(timestamp_utc)) OVER (PARTITION BY probe_id ORDER BY ingestion_id)
                 - epoch_us(timestamp_utc) AS lateness
      FROM readings)
GROUP BY probe_id
