WITH winners AS (
    SELECT r.*,
           arg_max([new_value], patch_id) FILTER (metric = 'raw_moisture_pct') AS moisture,
           arg_max([new_value], patch_id) FILTER (metric = 'raw_temp_c') AS temperature,
           arg_max([new_value], patch_id) FILTER (metric = 'battery_v' AND abs(new_value) < 100)
               AS voltage
    FROM readings AS r
    LEFT JOIN reading_patches AS p
      ON r.probe_id = p.probe_id AND timestamp_utc BETWEEN start_utc AND end_utc
    GROUP BY ALL
)
SELECT ingestion_id, probe_id, timestamp_utc,
       patched[1] AS raw_moisture_pct,
       patched[2] AS raw_temp_c,
       patched[3]::DECIMAL(4, 2) AS battery_v,
       patched IS DISTINCT FROM original AS changed
FROM (SELECT *,
             [raw_moisture_pct, raw_temp_c, battery_v] AS original,
             coalesce(moisture, original[1:1]) || coalesce(temperature, original[2:2])
                 || coalesce(voltage, original[3:3]) AS patched
      FROM winners)
