WITH edges AS (
    SELECT inspection_id, 'start' AS edge, probe_id, window_start AS lookup_time FROM inspections
    UNION ALL
    SELECT inspection_id, 'end', probe_id, window_end FROM inspections
)
SELECT edges.*, state, valid_from, valid_to
FROM edges
LEFT JOIN {{probe_state_history}} AS history
       ON history.probe_id = edges.probe_id AND valid_from <= lookup_time
QUALIFY row_number() OVER (PARTITION BY inspection_id, edge ORDER BY interval_no DESC) = 1
