WITH items AS MATERIALIZED (${usable_complaints}),
links AS MATERIALIZED (FROM (${item_pairs}) WHERE similarity > 0.85)
SELECT id AS complaint_id, program, cluster_id, size FROM (${linkage_labels})
