-- Every reading with its flags. Within a run, a reading's place among all of its probe's readings
-- and its place among those of the same temperature rise together, so their difference names it.
WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY probe_id ORDER BY timestamp_utc, ingestion_id) AS place,
           place - row_number() OVER (PARTITION BY probe_id, raw_temp_c
                                      ORDER BY timestamp_utc, ingestion_id) AS island
    FROM readings
)
SELECT *,
       if(raw_temp_c IS NULL, place, min(place) OVER run) AS run_place,
       nullif(count(raw_temp_c) OVER run, 0) AS run_rows,
       coalesce(run_rows >= 12, false) AS frozen,
       coalesce(raw_moisture_pct NOT BETWEEN 0 AND 100, false) AS invalid,
       battery_v < 2.8 AND coalesce(raw_moisture_pct, raw_temp_c) IS NULL AS dropout,
       if(dropout, 'dropout', if(frozen, 'frozen', if(invalid, 'invalid', 'ok'))) AS state,
       if(invalid, NULL, raw_moisture_pct) AS trusted_moisture,
       if(frozen, NULL, raw_temp_c) AS trusted_temp,
       (timestamp_utc AT TIME ZONE 'UTC')::DATE AS day,
       time_bucket(INTERVAL 1 HOUR, timestamp_utc) AS hour_start
FROM placed
WINDOW run AS (PARTITION BY probe_id, raw_temp_c, island)
