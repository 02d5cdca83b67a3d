WITH ${clustered_issues},
chosen AS MATERIALIZED (FROM (${representatives}) JOIN members USING (cluster_id, id)),
scored AS (
    SELECT a.cluster_id, a.program, b.cluster_id AS other, b.program AS elsewhere,
        ${similarity} AS score
    FROM chosen AS a JOIN chosen AS b ON a.program <> b.program)
SELECT cluster_id, program, count(DISTINCT elsewhere)::INT AS other_programs,
    first(other ORDER BY score DESC, other) AS best_cluster_id,
    first(elsewhere ORDER BY score DESC, other) AS best_program, max(score) AS similarity
FROM scored WHERE score > 0.85 GROUP BY cluster_id, program
