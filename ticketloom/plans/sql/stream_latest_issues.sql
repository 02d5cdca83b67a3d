SELECT key AS issue_key, record_id, fetched_at, summary, frs, severity, status, program,
    count(*) OVER (PARTITION BY key) AS fetches
FROM (SELECT *, trim(issue_key, ${space}) AS key FROM (${fetched_tickets}))
WHERE key <> '' AND fields IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, record_id DESC) = 1
