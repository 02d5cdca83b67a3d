WITH tickets AS MATERIALIZED (${fetched_tickets}), ${matching}
SELECT allowed.vin, allowed.frs, count(record_id) AS records, count(*) FILTER (chosen) AS chosen,
    count(DISTINCT nullif(trim(issue_key, ${space}), '')) AS issues,
    max(fetched_at) AS last_fetched_at
FROM allowed LEFT JOIN matches USING (vin, frs) LEFT JOIN tickets USING (record_id)
GROUP BY allowed.vin, allowed.frs
