SELECT *, (count(*) OVER (PARTITION BY cluster_id))::INT AS size
FROM items
JOIN (SELECT id, min(cluster_id) AS cluster_id FROM (${linkage_steps}) GROUP BY id) USING (id)
