WITH probe_hours AS (
    SELECT probe_id, hour_start, plot_id, median(trusted_moisture::DECIMAL(7, 4)) AS probe_median
    FROM {{flagged}} JOIN probes USING (probe_id)
    WHERE trusted_moisture IS NOT NULL AND plot_id IS NOT NULL
    GROUP BY ALL
)
SELECT probe_id, hour_start, plot_id, count(*) OVER peers AS peer_probes,
       probe_median, median(probe_median) OVER peers AS plot_median
FROM probe_hours
WINDOW peers AS (PARTITION BY plot_id, hour_start)
QUALIFY peer_probes >= 3 AND abs(probe_median - plot_median) > 5
