SELECT version, 5 + version AS column_count, total_rows, invalid_moisture_rows,
       if(version >= 2, battery_dropout_rows, NULL) AS battery_dropout_rows,
       if(version >= 3, frozen_temp_rows, NULL) AS frozen_temp_rows
FROM (SELECT *, unnest([1, 2, 3]) AS version FROM {{qa_overall}})
