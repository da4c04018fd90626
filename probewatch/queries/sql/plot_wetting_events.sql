WITH medians AS (
    SELECT probe_id, plot_id, hour_start, median(trusted_moisture::DECIMAL(7, 4)) AS level
    FROM {{flagged}} JOIN probes USING (probe_id)
    WHERE trusted_moisture IS NOT NULL AND plot_id IS NOT NULL
    GROUP BY ALL
), wetting AS (
    SELECT now.plot_id, now.hour_start, median(now.level - was.level) AS rise
    FROM medians AS now
    JOIN medians AS was
      ON was.probe_id = now.probe_id AND was.hour_start + INTERVAL 1 HOUR = now.hour_start
    GROUP BY ALL
    HAVING count_if(now.level - was.level >= 1) > greatest(1, count(*) / 2)
)
SELECT plot_id, min(hour_start) AS event_start, max(hour_start) + INTERVAL 1 HOUR AS event_end,
       sum(rise)::DECIMAL(14, 4) AS total_rise, max(rise)::DECIMAL(7, 4) AS peak_rise,
       date_diff('hour', lag(event_end) OVER (PARTITION BY plot_id ORDER BY event_start), event_start)
           AS hours_since_previous
FROM (SELECT *, epoch(hour_start) / 3600
                - row_number() OVER (PARTITION BY plot_id ORDER BY hour_start) AS stretch
      FROM wetting)
GROUP BY plot_id, stretch
