WITH latest AS (FROM {{flagged}} QUALIFY place = max(place) OVER (PARTITION BY probe_id))
SELECT probe_id,
       probes.probe_id IS NOT NULL AS registered,
       coalesce(total_rows, 0) AS total_rows,
       coalesce(flagged_rows, 0) AS flagged_rows,
       timestamp_utc AS last_seen,
       battery_v AS last_battery_v,
       CASE WHEN timestamp_utc IS NULL THEN 'never_reported'
            WHEN retired_at <= max(timestamp_utc) OVER () THEN 'retired'
            WHEN timestamp_utc + INTERVAL 2 HOUR < max(timestamp_utc) OVER () THEN 'silent'
            WHEN state = 'ok' AND battery_v < 2.8 THEN 'low_battery'
            ELSE state
       END AS status
FROM latest JOIN {{probe_counts}} USING (probe_id) FULL JOIN probes USING (probe_id)
