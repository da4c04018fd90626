-- One row per stretch of consecutive dropout readings.
WITH neighboured AS (
    SELECT *,
           place - row_number() OVER (PARTITION BY probe_id, dropout ORDER BY place) AS stretch,
           lag(battery_v) OVER in_order AS previous_v,
           lead(timestamp_utc) OVER in_order AS next_time
    FROM {{flagged}}
    WINDOW in_order AS (PARTITION BY probe_id ORDER BY place)
)
SELECT probe_id,
       row_number() OVER (PARTITION BY probe_id ORDER BY stretch) AS episode_no,
       count(*) AS dropout_rows,
       min(timestamp_utc) AS dropout_start,
       max(timestamp_utc) AS dropout_end,
       min(battery_v) AS min_battery_v,
       first(previous_v ORDER BY place) AS battery_before_v,
       last(next_time ORDER BY place) AS recovered_at,
       first(ingestion_id ORDER BY place) AS episode_id
FROM neighboured
WHERE dropout
GROUP BY probe_id, stretch
