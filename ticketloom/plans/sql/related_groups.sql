WITH ${clustered_issues}
SELECT id AS source_row, key AS issue_key, program, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM links WHERE a = id) AS links
FROM (${connected}) JOIN items USING (id)
