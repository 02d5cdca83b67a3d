WITH ${clustered_issues},
leads AS (
    SELECT *, coalesce(list_position(['Critical', 'High', 'Medium', 'Low'], severity), 5) AS mildness,
        (count(*) OVER (PARTITION BY cluster_id))::INT AS open_issues
    FROM labels WHERE coalesce(status, '') NOT IN ('Resolved', 'Closed', 'Rejected')
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY mildness, id) = 1)
SELECT cluster_id, program,
    (row_number() OVER (PARTITION BY program ORDER BY mildness, open_issues DESC, cluster_id))::INT
        AS queue_rank,
    key AS lead_key, severity, open_issues
FROM leads
