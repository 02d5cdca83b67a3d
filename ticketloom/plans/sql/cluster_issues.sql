WITH ${clustered_issues}
SELECT program,
    (row_number() OVER (
        PARTITION BY program ORDER BY size DESC, list(key ORDER BY id), cluster_id))::INT
        AS cluster_no,
    cluster_id, size, string_agg(key, ', ' ORDER BY id) AS issue_keys
FROM members GROUP BY program, cluster_id, size
