WITH slots AS (
    SELECT day, (day + unnest(range(144)) * INTERVAL 10 MINUTE) AT TIME ZONE 'UTC' AS slot
    FROM (SELECT DISTINCT (timestamp_utc AT TIME ZONE 'UTC')::DATE AS day FROM readings)
), filled AS (
    SELECT probe_id, time_bucket(INTERVAL 10 MINUTE, timestamp_utc) AS slot,
           count(raw_moisture_pct + raw_temp_c) > 0 AS complete
    FROM readings
    GROUP BY ALL
)
SELECT probe_id, day, count(*) AS expected_slots, count(complete) AS received_slots,
       count(*) FILTER (complete) AS complete_slots
FROM probes
JOIN slots ON coalesce(slot >= installed_at, true) AND coalesce(slot < retired_at, true)
LEFT JOIN filled USING (probe_id, slot)
GROUP BY ALL
