WITH ${clustered_issues}
SELECT x.key AS key_a, y.key AS key_b, x.cluster_id AS cluster_a, y.cluster_id AS cluster_b,
    similarity,
    CASE WHEN NOT verdict THEN 'wrongly_joined'
         WHEN x.program <> y.program THEN 'other_program'
         WHEN similarity <= 0.85 THEN 'not_similar'
         ELSE 'split_by_linkage' END AS cause
FROM (${judged_pairs}) JOIN labels AS x ON x.id = a JOIN labels AS y ON y.id = b
WHERE verdict <> (cluster_a = cluster_b)
