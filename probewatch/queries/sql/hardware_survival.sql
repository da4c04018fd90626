WITH lives AS (
    SELECT probe_id, issue, bool_or(shows) AS failure,
           (epoch_us(coalesce(min(timestamp_utc) FILTER (shows), max(timestamp_utc)))
            - epoch_us(min(timestamp_utc))) // 3600000000 AS duration_hours
    FROM (SELECT probe_id, timestamp_utc, unnest(['invalid', 'dropout', 'frozen']) AS issue,
                 unnest([invalid, dropout, frozen]) AS shows
          FROM {{flagged}})
    GROUP BY ALL
), steps AS (
    SELECT model_id, issue, duration_hours,
           (sum(count(*)) OVER (PARTITION BY model_id, issue ORDER BY duration_hours DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (failure) AS failed, count(*) FILTER (NOT failure) AS censored
    FROM lives LEFT JOIN probes USING (probe_id)
    GROUP BY model_id, issue, duration_hours
)
SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY model_id, issue ORDER BY duration_hours)
              AS survival
FROM steps
