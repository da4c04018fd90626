-- Two rows per flagged reading, one for each measure.
WITH flagged AS {{flagged}}
SELECT *, 'raw_moisture_pct' AS metric, raw_moisture_pct AS raw, trusted_moisture AS trusted
FROM flagged
UNION ALL
SELECT *, 'raw_temp_c', raw_temp_c, trusted_temp
FROM flagged
