SELECT probe_id, model_id,
       count(*) AS total_rows,
       count(*) FILTER (raw_moisture_pct NOT BETWEEN coalesce(moisture_min, 0)
                                                 AND coalesce(moisture_max, 100))
           AS invalid_moisture_rows,
       count(*) FILTER (battery_v < coalesce(low_battery_v, 2.8)
                        AND coalesce(raw_moisture_pct, raw_temp_c) IS NULL) AS battery_dropout_rows,
       count(*) FILTER (run_rows >= coalesce(frozen_run_rows, 12)) AS frozen_temp_rows
FROM {{flagged}} LEFT JOIN probes USING (probe_id) LEFT JOIN probe_models USING (model_id)
GROUP BY ALL
