WITH ${clustered_issues}
SELECT program, count(*) AS issues, count(DISTINCT cluster_id) FILTER (size > 1) AS clusters,
    count(*) FILTER (size > 1) AS clustered_issues, max(if(size > 1, size, 0)) AS largest,
    (clustered_issues - clusters) / issues AS duplicate_share
FROM labels GROUP BY program
