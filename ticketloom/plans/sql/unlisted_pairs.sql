WITH tickets AS MATERIALIZED (${fetched_tickets}), ${matching}
SELECT vin, frs, count(*) AS records,
    count(DISTINCT nullif(trim(issue_key, ${space}), '')) AS issues,
    max(fetched_at) AS last_fetched_at, vin IN (SELECT vin FROM allowed) AS vin_listed
FROM tickets JOIN vins USING (record_id)
WHERE frs <> '' AND record_id NOT IN (SELECT record_id FROM kept)
GROUP BY vin, frs
