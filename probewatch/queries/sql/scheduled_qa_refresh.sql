WITH appended AS (
    SELECT *, false AS from_file FROM readings
    UNION ALL BY NAME
    SELECT * REPLACE (ingestion_id + (SELECT max(ingestion_id) FROM readings) AS ingestion_id),
           true AS from_file
    FROM {{csv_load}}
)
SELECT if(grouping(probe_id) = 1, 'all', 'probe') AS scope, probe_id,
       count(*) FILTER (from_file) AS appended_rows,
       count(*) AS total_rows,
       count(*) FILTER (invalid) AS invalid_moisture_rows,
       count(*) FILTER (dropout) AS battery_dropout_rows,
       count(*) FILTER (frozen) AS frozen_temp_rows
FROM (WITH readings AS (FROM appended) FROM {{flagged}})
GROUP BY ROLLUP (probe_id)
