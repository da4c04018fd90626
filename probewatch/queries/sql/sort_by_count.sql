SELECT probe_id, count(*) AS total_rows
FROM readings
GROUP BY ALL
ORDER BY total_rows DESC, probe_id
