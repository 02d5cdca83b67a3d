WITH ${clustered_issues},
seen AS (SELECT cluster_id, program, list_distinct(list(vin)) AS vins FROM members GROUP BY ALL)
SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, program,
    len(list_intersect(a.vins, b.vins))::INT AS shared_vehicles,
    shared_vehicles / list_unique(a.vins || b.vins) AS jaccard
FROM seen AS a JOIN seen AS b USING (program) WHERE cluster_a < cluster_b AND shared_vehicles > 1
