WITH points AS (
    SELECT probe_id, metric, epoch_us(timestamp_utc) AS t, arg_max(trusted, ingestion_id) AS v
    FROM {{measures}}
    WHERE trusted IS NOT NULL
    GROUP BY ALL
), segments AS (
    SELECT *, lead(t) OVER in_order AS next_t, lead(v) OVER in_order AS next_v
    FROM points
    WINDOW in_order AS (PARTITION BY probe_id, metric ORDER BY t)
)
SELECT probe_id, metric, make_timestamptz(grid) AS grid_time,
       if(grid = t, v, v + (next_v - v) * ((grid - t) / (next_t - t))) AS value,
       grid <> t AS interpolated
FROM (SELECT *, (t // 600000000 + unnest(range(7))) * 600000000 AS grid FROM segments)
WHERE grid = t OR (t < grid AND grid < next_t AND next_t - t <= 3600e6)
