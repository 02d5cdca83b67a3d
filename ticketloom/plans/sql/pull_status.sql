SELECT pull_id, coalesce(arg_max(state, start_at), 'missing_page') AS outcome,
    count(*) FILTER (state IN ('complete', 'missing_page')) AS pages_read,
    coalesce(sum(len(issues)), 0)::BIGINT AS next_offset, attempts
FROM (SELECT pull_id, count(*) AS attempts FROM search_pages GROUP BY pull_id)
LEFT JOIN (${pull_paths}) USING (pull_id)
GROUP BY pull_id, attempts
