WITH tickets AS MATERIALIZED (
    SELECT *, trim(issue_key, ${space}) AS key
    FROM (${fetched_tickets}) WHERE key <> '' AND fields IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, record_id DESC) = 1),
${matching},
stored AS (SELECT coalesce(COLUMNS(* EXCLUDE (source_row)), '') FROM (${current_issues})),
fresh AS (SELECT * EXCLUDE (record_id) REPLACE (trim(issue_key, ${space}) AS issue_key) FROM kept)
SELECT *, if(issue_key IN (SELECT issue_key FROM stored), 'updated', 'inserted') AS action
FROM (FROM fresh EXCEPT FROM stored)
UNION ALL
SELECT *, 'unchanged' FROM (FROM fresh INTERSECT FROM stored)
UNION ALL
SELECT *, if(issue_key IN (SELECT key FROM tickets), 'deleted', 'unchanged')
FROM stored ANTI JOIN fresh USING (issue_key)
