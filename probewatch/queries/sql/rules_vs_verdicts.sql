WITH seen AS (
    SELECT inspection_id, lower(trim(verdict, ' ')) AS verdict, count(ingestion_id) AS held,
           bool_or(invalid) AS invalid, bool_or(dropout) AS dropout, bool_or(frozen) AS frozen
    FROM inspections AS i
    LEFT JOIN {{flagged}} AS r
      ON i.probe_id = r.probe_id AND timestamp_utc BETWEEN window_start AND window_end
    GROUP BY ALL
)
SELECT verdict,
       count(*) AS inspection_count,
       count(*) FILTER (held = 0) AS without_readings,
       count(*) FILTER (NOT (invalid OR dropout OR frozen)) AS unflagged,
       count(*) FILTER (invalid) AS with_invalid,
       count(*) FILTER (dropout) AS with_dropout,
       count(*) FILTER (frozen) AS with_frozen
FROM seen
WHERE verdict <> ''
GROUP BY verdict
