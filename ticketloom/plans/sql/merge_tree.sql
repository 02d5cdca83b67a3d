WITH items AS MATERIALIZED (${aligned_issues}),
links AS MATERIALIZED (FROM (${item_pairs}) WHERE similarity > 0.8)
SELECT id AS merged_id, cluster_id AS kept_id, program, height AS similarity,
    (count(*) OVER (PARTITION BY step, cluster_id))::INT AS size
FROM (${linkage_steps}) JOIN items USING (id)
QUALIFY id = was AND id <> cluster_id
