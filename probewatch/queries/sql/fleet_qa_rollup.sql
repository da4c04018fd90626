SELECT ['plot', 'farm', 'fleet'][1 + grouping(farm_id) + grouping(plot_id)] AS scope,
       farm_id, plot_id,
       coalesce(sum(COLUMNS('(total|moisture|dropout|temp)_rows')), 0)::BIGINT,
       count(*) AS probe_count,
       count(*) FILTER (flagged_rows > 0) AS faulty_probes
FROM {{probe_counts}} LEFT JOIN probes USING (probe_id)
GROUP BY ROLLUP (farm_id, plot_id)
