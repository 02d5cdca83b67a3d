WITH tickets AS MATERIALIZED (${fetched_tickets}), ${matching}
FROM kept
