SELECT battery_v < 2.8 AS low_battery,
       raw_moisture_pct IS NULL AS moisture_missing,
       raw_temp_c IS NULL AS temp_missing,
       invalid AS moisture_invalid,
       frozen AS temp_frozen,
       count(*) AS total_rows,
       count(DISTINCT probe_id) AS probe_count
FROM {{flagged}}
GROUP BY ALL
