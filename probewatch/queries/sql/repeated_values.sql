SELECT probe_id, raw_temp_c, sum(temp_run_length)::BIGINT AS repeated_value_count,
       min(run_start) AS first_seen, max(run_end) AS last_seen
FROM {{run_lengths}}
GROUP BY ALL
HAVING repeated_value_count >= 12
ORDER BY repeated_value_count DESC
