WITH tickets AS MATERIALIZED (${fetched_tickets}), ${matching}
SELECT search_name, count(*) AS downloaded, count(files) AS strict_kept,
    count(*) - count(files) AS strict_rejected, count(chosen) AS multi_kept,
    count(*) FILTER (via_tpv) AS via_tpv, count(*) FILTER (chosen AND files IS NULL) AS multi_only
FROM tickets
LEFT JOIN allowed ON allowed.vin = whole_vin AND allowed.frs = tickets.frs
LEFT JOIN (FROM matches WHERE chosen) USING (record_id)
GROUP BY search_name
