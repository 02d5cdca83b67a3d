WITH items AS MATERIALIZED (${aligned_issues}),
links AS MATERIALIZED (FROM (${item_pairs}) WHERE similarity > 0.9)
SELECT id AS source_row, key AS issue_key, program, cluster_id, size FROM (${linkage_labels})
