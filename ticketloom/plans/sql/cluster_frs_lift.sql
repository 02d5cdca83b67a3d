WITH ${clustered_issues}
SELECT cluster_id, frs, program, count(*)::INT AS members,
    count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS cluster_share,
    sum(count(*)) OVER (PARTITION BY program, frs) / sum(count(*)) OVER (PARTITION BY program)
        AS program_share,
    cluster_share / program_share AS lift
FROM labels WHERE trim(frs, ${space}) <> ''
GROUP BY cluster_id, frs, program, size QUALIFY size > 1
