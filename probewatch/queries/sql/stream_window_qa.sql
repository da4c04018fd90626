SELECT farm_id, window_start, window_start + INTERVAL 2 HOUR AS window_end,
       count(*) AS total_rows,
       count_if(invalid)::BIGINT AS invalid_moisture_rows,
       count_if(dropout)::BIGINT AS battery_dropout_rows,
       count_if(battery_v < 2.8)::BIGINT AS low_battery_rows
FROM (SELECT *,
             time_bucket(INTERVAL 30 MINUTE, timestamp_utc) - unnest(range(4)) * INTERVAL 30 MINUTE
                 AS window_start
      FROM {{flagged}} LEFT JOIN probes USING (probe_id))
GROUP BY ALL
