WITH counts AS (
    SELECT count(*) AS total, count(*) FILTER (invalid) AS invalid,
           count(*) FILTER (dropout) AS dropout, count(*) FILTER (frozen) AS frozen,
           count(*) FILTER (run_rows >= 24) AS long_frozen
    FROM {{flagged}}
)
SELECT 'loaded' AS stage, true AS view_exists, total AS staged_rows, total AS total_rows,
       invalid AS invalid_moisture_rows, dropout AS battery_dropout_rows, frozen AS frozen_temp_rows
FROM counts
UNION ALL SELECT 'defined', true, 0, 0, 0, 0, 0
UNION ALL SELECT 'replaced', true, total, total, invalid, dropout, long_frozen FROM counts
UNION ALL SELECT 'dropped', false, total, NULL, NULL, NULL, NULL FROM counts
