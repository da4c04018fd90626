WITH findings AS (
    SELECT probe_id, timestamp_utc,
           unnest(['impossible_moisture', 'low_battery', 'battery_dropout', 'repeated_temp',
                   'frozen_temp']) AS finding,
           unnest([invalid, battery_v < 2.8, dropout, occurrences >= 12, frozen]) AS applies
    FROM (SELECT *, count(raw_temp_c) OVER (PARTITION BY probe_id, raw_temp_c) AS occurrences
          FROM {{flagged}})
)
SELECT probe_id, finding, count(*) AS affected_rows,
       min(timestamp_utc) AS first_seen, max(timestamp_utc) AS last_seen
FROM findings
WHERE applies
GROUP BY ALL
