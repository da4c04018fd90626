SELECT panel_id, hour_start,
       count(value) AS value_rows,
       arg_min(value, place) AS open_value,
       arg_max(value, place) AS close_value,
       min(value) AS min_value,
       max(value) AS max_value,
       count(*) FILTER (value < lower_limit OR value > upper_limit) AS breach_rows
FROM chart_panels
JOIN (SELECT probe_id, hour_start, place,
             unnest(['raw_moisture_pct', 'raw_temp_c', 'battery_v']) AS metric,
             unnest([raw_moisture_pct, raw_temp_c, battery_v]) AS value
      FROM {{flagged}}) USING (probe_id, metric)
GROUP BY ALL
