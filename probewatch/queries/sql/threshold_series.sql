WITH cells AS {{line_cells}},
named AS (
    SELECT file_id, position, text AS name
    FROM cells
    WHERE is_header
    QUALIFY list_sort(list(text) OVER (PARTITION BY file_id))
            = ['battery_v', 'probe_id', 'raw_moisture_pct', 'raw_temp_c', 'timestamp_utc']
), points AS (
    SELECT max(whole) FILTER (name = 'probe_id') OVER line AS probe_id,
           max(instant) FILTER (name = 'timestamp_utc') OVER line AS timestamp_utc,
           name AS metric,
           unrounded AS value
    FROM cells JOIN named USING (file_id, position)
    WHERE is_data AND field_count = 5
    WINDOW line AS (PARTITION BY file_id, line_no)
    QUALIFY count(*) FILTER (CASE name WHEN 'probe_id' THEN whole IS NOT NULL
                                       WHEN 'timestamp_utc' THEN instant IS NOT NULL
                                       WHEN 'battery_v' THEN abs(rounded) < 100
                                       ELSE text IS NULL OR abs(rounded) < 1000
                             END) OVER line = 5
)
SELECT panel_id, probe_id, timestamp_utc, metric, value, lower_limit, upper_limit
FROM chart_panels JOIN points USING (probe_id, metric)
WHERE metric NOT IN ('probe_id', 'timestamp_utc')
