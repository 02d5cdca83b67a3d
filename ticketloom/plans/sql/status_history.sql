WITH seen AS (
    SELECT trim(issue_key, ${space}) AS key, status, fetched_at,
        row_number() OVER (PARTITION BY key ORDER BY fetched_at, record_id) AS place,
        row_number() OVER (PARTITION BY key, status ORDER BY fetched_at, record_id) AS repeat
    FROM (${fetched_tickets}) WHERE key <> '' AND status IS NOT NULL)
SELECT key AS issue_key, (row_number() OVER runs)::INT AS version_no, status,
    min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER runs AS valid_to, count(*) AS records
FROM seen GROUP BY key, status, place - repeat
WINDOW runs AS (PARTITION BY key ORDER BY min(place))
