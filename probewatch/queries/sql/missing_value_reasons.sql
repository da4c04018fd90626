SELECT ingestion_id, probe_id, timestamp_utc, metric, raw AS raw_value,
       CASE WHEN raw IS NOT NULL THEN if(metric = 'raw_temp_c', 'frozen', 'impossible')
            WHEN dropout THEN 'battery_dropout'
            WHEN battery_v < 2.8 THEN 'low_battery'
            ELSE 'unexplained'
       END AS reason
FROM {{measures}}
WHERE trusted IS NULL
