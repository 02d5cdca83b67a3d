SELECT pull_id, issue_offset, files IS NOT NULL AS kept, coalesce(issue_key, '') AS issue_key,
    summary, found_datetime, frs, coalesce(severity, '') AS severity, vin,
    coalesce(status, '') AS status, coalesce(program, '') AS program
FROM (SELECT *, whole_vin AS vin FROM (${landed_tickets}))
LEFT JOIN (${allowlist_load}) USING (vin, frs)
