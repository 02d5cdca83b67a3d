WITH ${clustered_issues},
a AS MATERIALIZED (${usable_complaints}),
best AS (
    SELECT a.id AS complaint_id, cluster_id, min(${similarity}) AS fit
    FROM a JOIN labels AS b USING (program) GROUP BY a.id, cluster_id HAVING fit > 0.85
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY fit DESC, cluster_id) = 1)
SELECT DISTINCT complaint_id,
    CASE WHEN NOT ${usable} THEN 'unusable' WHEN fit IS NULL THEN 'new'
         ELSE 'assigned' END AS outcome,
    cluster_id, fit
FROM complaints LEFT JOIN best USING (complaint_id)
