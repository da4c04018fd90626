SELECT inspection_id, i.probe_id,
       count(ingestion_id) AS total_rows,
       count(*) FILTER (invalid) AS invalid_moisture_rows,
       count(*) FILTER (dropout) AS battery_dropout_rows,
       count(*) FILTER (frozen) AS frozen_temp_rows,
       arg_min(ingestion_id, place) AS first_id,
       arg_max(ingestion_id, place) AS last_id
FROM inspections AS i
LEFT JOIN {{flagged}} AS r
       ON r.probe_id = i.probe_id AND timestamp_utc BETWEEN window_start AND window_end
GROUP BY ALL
