WITH RECURSIVE placed AS MATERIALIZED (FROM {{outages}} LEFT JOIN probes USING (probe_id)),
links AS MATERIALIZED (
    SELECT a.episode_id AS one, b.episode_id AS other
    FROM placed AS a JOIN placed AS b USING (farm_id)
    WHERE a.probe_id <> b.probe_id
      AND a.dropout_start <= b.dropout_end AND b.dropout_start <= a.dropout_end
      AND (a.east_m::BIGINT - b.east_m) ** 2 + (a.north_m::BIGINT - b.north_m) ** 2 <= 200 ** 2
),
reached(episode_id, origin) AS (
    SELECT episode_id, episode_id FROM placed
    UNION
    SELECT other, origin FROM reached JOIN links ON episode_id = one
)
SELECT episode_id, probe_id, dropout_start, dropout_end, incident_id,
       count(DISTINCT probe_id) OVER (PARTITION BY incident_id) AS incident_probes
FROM placed
JOIN (SELECT episode_id, min(origin) AS incident_id FROM reached GROUP BY ALL) USING (episode_id)
