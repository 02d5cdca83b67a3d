WITH report AS (
    SELECT string_split(
        E'SEM-64 issue clusters by Program\nCosine similarity threshold: 0.8500\n' || coalesce(
            string_agg(
                if(cluster_no = 1, E'\nProgram: ' || program || E'\n', '')
                    || '  Cluster ' || cluster_no || ': ' || issue_keys,
                E'\n' ORDER BY program, cluster_no),
            E'\nNo multi-issue clusters found.'),
        E'\n') AS lines
    FROM (${cluster_issues}))
SELECT generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM report
