WITH tickets AS MATERIALIZED (${fetched_tickets}), ${matching}
SELECT record_id, issue_key,
    CASE WHEN fields IS NULL THEN 'unreadable'
         WHEN record_id NOT IN (SELECT record_id FROM vins) THEN 'no_vin'
         WHEN frs = '' THEN 'no_frs'
         WHEN record_id NOT IN (SELECT record_id FROM vins JOIN allowed USING (vin))
              THEN 'vin_not_listed'
         ELSE 'frs_not_listed' END AS reason
FROM tickets ANTI JOIN kept USING (record_id)
