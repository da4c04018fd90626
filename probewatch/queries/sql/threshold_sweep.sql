WITH trials(rule, threshold) AS (
    SELECT 'invalid', unnest([60, 80, 90, 100, 110])
    UNION ALL SELECT 'dropout', unnest([2.4, 2.6, 2.8, 3.0, 3.2])
    UNION ALL SELECT 'frozen', unnest([3, 6, 12, 24, 72])
)
SELECT rule, threshold::DECIMAL(5, 2) AS threshold,
       count(probe_id) AS flagged_rows, count(DISTINCT probe_id) AS flagged_probes
FROM trials LEFT JOIN {{flagged}}
  ON CASE rule WHEN 'invalid' THEN raw_moisture_pct NOT BETWEEN 0 AND threshold
               WHEN 'frozen' THEN run_rows >= threshold
               ELSE battery_v < threshold AND coalesce(raw_moisture_pct, raw_temp_c) IS NULL
     END
GROUP BY ALL
