SELECT run.* EXCLUDE (run_place),
       arg_min(later.timestamp_utc, later.place) AS resumed_at,
       arg_min(later.raw_temp_c, later.place) AS resumed_temp_c
FROM {{flatlines}} AS run
LEFT JOIN {{flagged}} AS later
  ON later.probe_id = run.probe_id AND later.place > run.run_place
 AND later.raw_temp_c <> run.raw_temp_c
GROUP BY ALL
