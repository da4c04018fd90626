WITH paused AS (
    SELECT *, timestamp_utc > lag(timestamp_utc) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM {{flagged}}
    WINDOW in_order AS (PARTITION BY probe_id ORDER BY place)
)
SELECT probe_id, min(timestamp_utc) AS flag_start, max(timestamp_utc) AS flag_end,
       raw_temp_c, count(*) AS flagged_rows
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY probe_id ORDER BY place) AS pauses
      FROM paused)
GROUP BY probe_id, run_place, pauses, raw_temp_c
HAVING flag_end >= flag_start + INTERVAL 2 HOUR
