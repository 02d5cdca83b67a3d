WITH ${clustered_issues},
spread AS (
    SELECT cluster_id, program, count(DISTINCT vin)::INT AS vehicles,
        count(DISTINCT key)::INT AS issues, min(day) AS first_day, max(day) AS last_day
    FROM members GROUP BY cluster_id, program HAVING vehicles > 1)
SELECT cluster_id, program,
    (row_number() OVER (PARTITION BY program ORDER BY vehicles DESC, issues DESC, cluster_id))::INT
        AS defect_rank,
    vehicles, issues, first_day, last_day
FROM spread
