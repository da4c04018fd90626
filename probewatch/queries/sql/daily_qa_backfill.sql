SELECT day, probe_id,
       count(*) AS total_rows,
       count_if(invalid)::BIGINT AS invalid_moisture_rows,
       count_if(dropout)::BIGINT AS battery_dropout_rows,
       count_if(frozen)::BIGINT AS frozen_temp_rows
FROM {{flagged}}
GROUP BY ALL
