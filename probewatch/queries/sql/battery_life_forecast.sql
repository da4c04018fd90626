WITH last_cycle AS (
    SELECT probe_id, battery_v,
           (epoch_us(timestamp_utc) - max(epoch_us(timestamp_utc)) OVER probe) / 86400e6 AS days
    FROM {{powered}}
    WINDOW probe AS (PARTITION BY probe_id)
    QUALIFY cycle_no = max(cycle_no) OVER probe
)
SELECT probe_id,
       count(*) AS fit_rows,
       regr_slope(battery_v, days) AS slope_v_per_day,
       regr_intercept(battery_v, days) AS fitted_v,
       if(slope_v_per_day < -0.001, greatest(fitted_v - 2.8, 0) / -slope_v_per_day, NULL)
           AS days_left
FROM last_cycle
GROUP BY probe_id
HAVING fit_rows >= 12 AND min(days) <= -2 / 24
