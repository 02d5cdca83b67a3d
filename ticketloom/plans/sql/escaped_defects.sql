WITH outcomes AS MATERIALIZED (${assign_complaints}),
known AS MATERIALIZED (
    WITH ${clustered_issues}
    SELECT 'ticket' AS origin, cluster_id AS defect_id, count(DISTINCT key) AS keys,
        min(day) AS first_day
    FROM labels GROUP BY cluster_id),
filed AS MATERIALIZED (FROM (${usable_complaints}) JOIN outcomes ON id = complaint_id),
unknown AS MATERIALIZED (
    WITH items AS MATERIALIZED (SELECT * EXCLUDE (cluster_id) FROM filed WHERE outcome = 'new'),
    links AS MATERIALIZED (FROM (${item_pairs}) WHERE similarity > 0.85)
    FROM (${linkage_labels})),
defects AS (
    SELECT if(outcome = 'new', 'complaint', 'ticket') AS origin, cluster_id AS defect_id, program,
        count(*) AS reports, count(DISTINCT vin) AS vehicles, min(reported_at) AS first_reported_at
    FROM (FROM filed WHERE outcome = 'assigned' UNION ALL BY NAME FROM unknown) GROUP BY ALL)
SELECT origin, defect_id, program,
    (row_number() OVER (
        PARTITION BY program ORDER BY vehicles DESC, reports DESC, origin, defect_id))::INT
        AS defect_rank,
    coalesce(keys, 0) AS tickets, reports AS complaints, vehicles, first_reported_at,
    (floor(epoch(first_reported_at) / 86400) - (first_day - DATE '1970-01-01'))::INT AS lead_days
FROM defects LEFT JOIN known USING (origin, defect_id)
