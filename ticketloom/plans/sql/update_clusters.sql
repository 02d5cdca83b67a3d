WITH earlier AS (
    WITH items AS MATERIALIZED (FROM (${aligned_issues}) WHERE day < DATE '2026-04-01'),
    links AS MATERIALIZED (FROM (${item_pairs}) WHERE similarity > 0.85)
    SELECT id, cluster_id AS previous_id, size AS previous_size
    FROM (${linkage_labels}) WHERE size > 1),
${clustered_issues}
SELECT cluster_id, program, size, previous_id, count(previous_id)::INT AS shared,
    CASE WHEN previous_id IS NULL THEN 'new'
         WHEN shared = previous_size AND shared = size THEN 'same'
         WHEN shared = previous_size AND count(previous_id) OVER (PARTITION BY cluster_id) = 1
              THEN 'grown'
         ELSE 'regrouped' END AS change
FROM members LEFT JOIN earlier USING (id)
GROUP BY cluster_id, program, size, previous_id, previous_size
QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY shared DESC, previous_id) = 1
