SELECT farm_id,
       row_number() OVER (PARTITION BY farm_id
                          ORDER BY flagged_rows / total_rows DESC, flagged_rows DESC, probe_id)::INT
           AS farm_rank,
       probe_id, total_rows, flagged_rows,
       flagged_rows / total_rows AS flagged_share,
       CASE greatest(battery_dropout_rows, frozen_temp_rows, invalid_moisture_rows)
            WHEN battery_dropout_rows THEN 'dropout'
            WHEN frozen_temp_rows THEN 'frozen'
            ELSE 'invalid'
       END AS main_issue
FROM {{probe_counts}} JOIN probes USING (probe_id)
WHERE flagged_rows > 0 AND farm_id IS NOT NULL
QUALIFY farm_rank <= 3
