WITH ${clustered_issues}
SELECT a.id AS source_row, a.key AS issue_key, cluster_id, b.id AS fixed_row, b.key AS fixed_key,
    (a.day - b.day)::INT AS days_between
FROM members AS a JOIN members AS b USING (cluster_id)
WHERE coalesce(a.status, '') NOT IN ('Resolved', 'Closed', 'Rejected')
    AND b.status IN ('Resolved', 'Closed') AND b.key <> a.key AND b.day < a.day
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.day DESC, b.id DESC) = 1
