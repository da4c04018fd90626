WITH deliveries AS (
    SELECT 0 AS wave, * FROM readings UNION ALL BY NAME SELECT 1 AS wave, * FROM {{csv_load}}
), merged AS (
    SELECT probe_id, timestamp_utc,
           last([raw_moisture_pct, raw_temp_c, battery_v] ORDER BY wave, ingestion_id) AS final,
           last([raw_moisture_pct, raw_temp_c, battery_v] ORDER BY ingestion_id) FILTER (wave = 0)
               AS original
    FROM deliveries
    GROUP BY ALL
)
SELECT probe_id, timestamp_utc,
       final[1] AS raw_moisture_pct, final[2] AS raw_temp_c, final[3]::DECIMAL(4, 2) AS battery_v,
       CASE WHEN original IS NULL THEN 'inserted'
            WHEN original IS DISTINCT FROM final THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM merged
