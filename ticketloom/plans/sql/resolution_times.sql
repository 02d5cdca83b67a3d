WITH seen AS (
    SELECT trim(issue_key, ${space}) AS key, ${program} AS program,
        status NOT IN ('Resolved', 'Closed', 'Rejected') AS is_open,
        floor(epoch(fetched_at) / 86400) AS day,
        row_number() OVER (PARTITION BY key ORDER BY fetched_at, record_id) AS place
    FROM (${fetched_tickets}) WHERE key <> '' AND status IS NOT NULL),
tickets AS (
    SELECT first(program ORDER BY place) AS program, bool_or(NOT is_open) AS ended,
        (coalesce(min(day) FILTER (NOT is_open), max(day)) - min(day))::INT AS open_days
    FROM (FROM seen QUALIFY bool_or(is_open) OVER (PARTITION BY key ORDER BY place)) GROUP BY key),
days AS (
    SELECT program, open_days,
        (sum(count(*)) OVER (PARTITION BY program ORDER BY open_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (ended) AS finished, count(*) FILTER (NOT ended) AS censored
    FROM tickets GROUP BY program, open_days)
SELECT *,
    product(1 - finished / at_risk) OVER (PARTITION BY program ORDER BY open_days) AS open_share
FROM days
