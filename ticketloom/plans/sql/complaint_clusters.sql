WITH items AS MATERIALIZED (${usable_complaints}),
links AS MATERIALIZED (FROM (${item_pairs}) WHERE similarity > 0.85)
SELECT cluster_id, program, first(summary ORDER BY id) AS summary, size,
    count(DISTINCT vin)::INT AS vehicles, min(reported_at) AS first_reported_at,
    max(reported_at) AS last_reported_at
FROM (${linkage_labels}) WHERE size > 1 GROUP BY cluster_id, program, size
