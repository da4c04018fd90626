SELECT probe_id, cycle_no,
       count(*) AS cycle_rows,
       min(timestamp_utc) AS cycle_start,
       max(timestamp_utc) AS cycle_end,
       arg_min(battery_v, place) AS start_v,
       arg_max(battery_v, place) AS end_v,
       (start_v - end_v) / nullif((epoch_us(cycle_end) - epoch_us(cycle_start)) / 86400e6, 0)
           AS drain_v_per_day
FROM {{powered}}
GROUP BY probe_id, cycle_no
