WITH items AS MATERIALIZED (
    SELECT vec_id AS id, label AS program, embedding FROM embeddings WHERE ${usable}),
links AS MATERIALIZED (FROM (${item_pairs}) WHERE similarity > 0.25)
SELECT cluster_id, program AS label, size, string_agg(id, ', ' ORDER BY id) AS members
FROM (${linkage_labels}) WHERE size > 1 GROUP BY cluster_id, program, size
