WITH paused AS (
    SELECT *, timestamp_utc > lag(timestamp_utc) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM {{flagged}}
    WHERE dropout
    WINDOW in_order AS (PARTITION BY probe_id ORDER BY place)
)
SELECT probe_id, min(timestamp_utc) AS session_start, max(timestamp_utc) AS session_end,
       count(*) AS dropout_rows, min(battery_v) AS min_battery_v
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY probe_id ORDER BY place) AS pauses
      FROM paused)
GROUP BY probe_id, pauses
