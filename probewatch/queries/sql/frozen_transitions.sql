SELECT probe_id, episode_no, edge, ingestion_id, timestamp_utc, r.raw_temp_c,
       r.run_place = edges.run_place AS in_episode
FROM (SELECT *, unnest(['start', 'end']) AS edge, unnest([flag_start, flag_end]) AS edge_time
      FROM {{flatlines}}) AS edges
JOIN {{flagged}} AS r USING (probe_id)
WHERE abs(epoch_us(timestamp_utc) - epoch_us(edge_time)) <= 3600e6
