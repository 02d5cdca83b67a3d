WITH tickets AS MATERIALIZED (${landed_tickets}), ${matching}
SELECT row_number() OVER (ORDER BY record_id) - 1 AS source_row, pull_id, issue_offset,
    kept.* EXCLUDE (record_id)
FROM kept JOIN tickets USING (record_id)
