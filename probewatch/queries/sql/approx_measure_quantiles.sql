WITH sorted AS (
    SELECT (timestamp_utc AT TIME ZONE 'UTC')::DATE AS day, metric,
           count(*) AS value_rows, list(value ORDER BY value) AS ascending
    FROM (UNPIVOT readings ON raw_moisture_pct, raw_temp_c, battery_v INTO NAME metric VALUE value)
    GROUP BY ALL
)
SELECT day, metric, value_rows,
       ascending[(value_rows * 1 + 99) // 100] AS p01,
       ascending[(value_rows * 25 + 99) // 100] AS p25,
       ascending[(value_rows * 50 + 99) // 100] AS p50,
       ascending[(value_rows * 75 + 99) // 100] AS p75,
       ascending[(value_rows * 99 + 99) // 100] AS p99
FROM sorted
