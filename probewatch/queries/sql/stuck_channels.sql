WITH channels AS (
    SELECT probe_id, timestamp_utc, place,
           unnest(['raw_moisture_pct', 'raw_temp_c', 'battery_v', 'all']) AS channel,
           unnest([[raw_moisture_pct], [raw_temp_c], [battery_v],
                   [raw_moisture_pct, raw_temp_c, battery_v]]) AS shown
    FROM {{flagged}}
)
SELECT probe_id, channel,
       row_number() OVER (PARTITION BY probe_id, channel ORDER BY min(place)) AS episode_no,
       if(channel = 'all', NULL, shown[1]) AS stuck_value,
       count(*) AS run_rows, min(timestamp_utc) AS run_start, max(timestamp_utc) AS run_end
FROM (SELECT *,
             place - row_number() OVER (PARTITION BY probe_id, channel, shown ORDER BY place) AS run
      FROM channels
      WHERE list_count(shown) = len(shown))
GROUP BY probe_id, channel, shown, run
HAVING count(*) >= 12
