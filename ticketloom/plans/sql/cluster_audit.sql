WITH ${clustered_issues},
scored AS (
    SELECT a.cluster_id, a.program, a.id AS a, b.id AS b, ${similarity} AS similarity
    FROM members AS a JOIN members AS b ON a.cluster_id = b.cluster_id AND a.id < b.id)
SELECT cluster_id, program, count(*) AS pairs, min(similarity) AS min_similarity,
    avg(similarity) AS mean_similarity, first(a ORDER BY similarity, a, b) AS row_a,
    first(b ORDER BY similarity, a, b) AS row_b, min_similarity + 0.000001 >= 0.85 AS passes
FROM scored GROUP BY cluster_id, program
