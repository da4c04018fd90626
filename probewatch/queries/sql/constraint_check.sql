WITH checked AS (
    SELECT 'staged' AS source, * FROM readings
    UNION ALL BY NAME
    SELECT 'incoming' AS source, * FROM {{typed_lines}} WHERE field_count = 5
), counts AS (
    SELECT sources.source,
           count(checked.source) AS checked_rows,
           checked_rows - count(probe_id) AS "not_null:probe_id",
           checked_rows - count(timestamp_utc) AS "not_null:timestamp_utc",
           checked_rows - count(raw_moisture_pct) AS "not_null:raw_moisture_pct",
           checked_rows - count(raw_temp_c) AS "not_null:raw_temp_c",
           checked_rows - count(battery_v) AS "not_null:battery_v",
           count(probe_id || '@' || epoch_us(timestamp_utc))
               - count(DISTINCT probe_id || '@' || epoch_us(timestamp_utc)) AS "unique:probe_time",
           count(ingestion_id) - count(DISTINCT ingestion_id) AS "unique:ingestion_id"
    FROM (VALUES ('staged'), ('incoming')) AS sources(source)
    LEFT JOIN checked ON sources.source = checked.source
    GROUP BY sources.source
)
SELECT source, check_name,
       check_name NOT IN ('not_null:raw_moisture_pct', 'not_null:raw_temp_c', 'unique:probe_time')
           AS declared,
       checked_rows, violations
FROM (UNPIVOT counts ON COLUMNS(':') INTO NAME check_name VALUE violations)
WHERE source = 'staged' OR check_name <> 'unique:ingestion_id'
