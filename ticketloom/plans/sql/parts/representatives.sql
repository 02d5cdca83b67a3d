SELECT a.cluster_id, a.id, min(${similarity}) AS worst_similarity
FROM members AS a JOIN members AS b ON a.cluster_id = b.cluster_id AND a.id <> b.id
GROUP BY a.cluster_id, a.id
QUALIFY row_number() OVER (PARTITION BY a.cluster_id ORDER BY worst_similarity DESC, a.id) = 1
