SELECT probe_id,
       row_number() OVER in_order AS interval_no,
       state,
       min(timestamp_utc) AS valid_from,
       lead(min(timestamp_utc)) OVER in_order AS valid_to,
       count(*) AS state_rows
FROM (SELECT *, place - row_number() OVER (PARTITION BY probe_id, state ORDER BY place) AS stretch
      FROM {{flagged}})
GROUP BY probe_id, state, stretch
WINDOW in_order AS (PARTITION BY probe_id ORDER BY min(place))
