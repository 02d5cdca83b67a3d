WITH tickets AS MATERIALIZED (${fetched_tickets})
SELECT record_id, vin, issue_key FROM (${named_vins}) JOIN tickets USING (record_id)
