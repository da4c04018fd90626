WITH flagged AS {{flagged}},
quiet_starts AS (
    SELECT probe_id, place
    FROM flagged
    WINDOW stretch AS (PARTITION BY probe_id ORDER BY place
                       ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING)
    QUALIFY count(raw_temp_c) OVER stretch = 12
        AND max(raw_temp_c) OVER stretch - min(raw_temp_c) OVER stretch <= 0.02
)
SELECT ingestion_id, probe_id, timestamp_utc, raw_temp_c, frozen AS frozen_temp_flag
FROM flagged
SEMI JOIN (SELECT probe_id, place + unnest(range(12)) AS place FROM quiet_starts)
USING (probe_id, place)
