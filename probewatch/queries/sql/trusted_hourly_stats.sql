SELECT probe_id, hour_start, count(*) AS total_rows,
       count(trusted_moisture) AS moisture_rows, avg(trusted_moisture) AS mean_moisture,
       min(trusted_moisture) AS min_moisture, max(trusted_moisture) AS max_moisture,
       count(trusted_temp) AS temp_rows, avg(trusted_temp) AS mean_temp,
       min(trusted_temp) AS min_temp, max(trusted_temp) AS max_temp
FROM {{flagged}}
GROUP BY ALL
