SELECT probe_id, metric,
       count(raw) AS raw_rows, avg(raw) AS raw_mean, stddev_pop(raw) AS raw_stddev,
       count(trusted) AS trusted_rows, avg(trusted) AS trusted_mean,
       stddev_pop(trusted) AS trusted_stddev
FROM {{measures}}
GROUP BY ALL
