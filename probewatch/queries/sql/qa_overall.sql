SELECT coalesce(sum(COLUMNS(* EXCLUDE (probe_id))), 0)::BIGINT FROM {{qa_by_probe}}
