WITH ${clustered_issues},
weeks AS (SELECT cluster_id, program, key, date_trunc('week', day)::DATE AS week FROM members)
SELECT cluster_id, a.week AS week_start, a.program, count(DISTINCT a.key)::INT AS issues,
    (count(DISTINCT b.key) FILTER (a.week - b.week BETWEEN 7 AND 28))::INT AS earlier_issues,
    a.week = min(b.week) AS is_first
FROM weeks AS a JOIN weeks AS b USING (cluster_id) WHERE a.week IS NOT NULL
GROUP BY cluster_id, a.week, a.program HAVING issues >= 3 AND issues > earlier_issues
