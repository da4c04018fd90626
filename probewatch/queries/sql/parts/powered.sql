-- Readings with a healthy voltage, numbered by battery.
SELECT *, 1 + count(*) FILTER (rise >= 0.5) OVER (PARTITION BY probe_id ORDER BY place) AS cycle_no
FROM (SELECT *,
             row_number() OVER in_order AS place,
             battery_v - lag(battery_v) OVER in_order AS rise
      FROM readings
      WHERE battery_v >= 2.8
      WINDOW in_order AS (PARTITION BY probe_id ORDER BY timestamp_utc, ingestion_id))
