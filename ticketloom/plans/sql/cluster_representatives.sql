WITH ${clustered_issues}
SELECT cluster_id, program, size, id AS source_row, key AS issue_key,
    trim(coalesce(summary, ''), ${space}) AS summary, worst_similarity
FROM (${representatives}) JOIN members USING (cluster_id, id)
