WITH outcomes AS (
    SELECT day,
           unnest(['invalid', 'dropout', 'frozen', 'repeated']) AS test_name,
           unnest([1, 5, 5, 5]) AS allowed_percent,
           unnest([invalid, dropout, frozen, ingestion_id > first_id]) AS fails
    FROM (SELECT *, min(ingestion_id) OVER (PARTITION BY probe_id, timestamp_utc) AS first_id
          FROM {{flagged}})
), tests AS (
    SELECT day, test_name,
           count(*) AS total_rows,
           count(*) FILTER (fails) AS failing_rows,
           failing_rows * 100 <= total_rows * allowed_percent AS passed
    FROM outcomes
    GROUP BY day, test_name, allowed_percent
)
SELECT *, bool_and(passed) OVER (PARTITION BY day) AS published FROM tests
