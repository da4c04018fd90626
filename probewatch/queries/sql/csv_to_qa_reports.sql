WITH readings AS {{csv_load}}
SELECT 'probe' AS scope, * FROM {{qa_by_probe}}
UNION ALL BY NAME
SELECT 'all' AS scope, * FROM {{qa_overall}}
