SELECT probe_id, raw_temp_c, sum(flagged_rows)::BIGINT AS flagged_rows,
       min(flag_start) AS flag_start, max(flag_end) AS flag_end
FROM {{flatlines}}
GROUP BY ALL
ORDER BY flagged_rows DESC
