WITH series AS (
    SELECT pull_id, lag(pull_id) OVER (
        PARTITION BY arg_max(search_name, page_id) ORDER BY pull_id) AS previous_pull_id
    FROM search_pages JOIN (${pull_status}) USING (pull_id)
    WHERE outcome = 'complete' GROUP BY pull_id QUALIFY previous_pull_id IS NOT NULL),
held AS MATERIALIZED (
    SELECT pull_id AS holder, trim(issue_key, ${space}) AS key,
        arg_max(struct_pack(summary, found_datetime, frs, tpv, severity, status, program),
                issue_offset) AS shown
    FROM (${landed_tickets}) WHERE key <> '' GROUP BY holder, key)
SELECT pull_id, key AS issue_key, previous_pull_id,
    CASE WHEN a.shown IS NULL THEN 'added' WHEN b.shown IS NULL THEN 'removed'
         ELSE 'changed' END AS change,
    a.shown.status AS old_status, b.shown.status AS new_status
FROM (FROM series JOIN held ON holder = previous_pull_id) AS a
FULL JOIN (FROM series JOIN held ON holder = pull_id) AS b USING (pull_id, previous_pull_id, key)
WHERE a.shown IS DISTINCT FROM b.shown
