WITH tickets AS MATERIALIZED (${fetched_tickets}), ${matching}
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, ${program} AS program,
    count(*) AS downloaded, count(chosen) AS kept, count(*) - count(chosen) AS dropped
FROM tickets LEFT JOIN (FROM matches WHERE chosen) USING (record_id) GROUP BY 1, 2
