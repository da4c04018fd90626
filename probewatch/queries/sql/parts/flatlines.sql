-- One row per frozen run.
SELECT probe_id,
       row_number() OVER (PARTITION BY probe_id ORDER BY run_place) AS episode_no,
       raw_temp_c,
       count(*) AS flagged_rows,
       min(timestamp_utc) AS flag_start,
       max(timestamp_utc) AS flag_end,
       run_place
FROM {{flagged}}
WHERE frozen
GROUP BY probe_id, run_place, raw_temp_c
