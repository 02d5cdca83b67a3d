SELECT record_id, issue_key, summary, found_datetime, frs, tpv, severity, status, program
FROM (${fetched_tickets})
