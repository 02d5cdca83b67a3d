WITH tickets AS MATERIALIZED (${fetched_tickets}), ${matching}
SELECT record_id, vin, frs, via_tpv, chosen FROM matches
