allowed AS MATERIALIZED (${allowlist_load}),
vins AS MATERIALIZED (${named_vins}),
matches AS MATERIALIZED (
    SELECT record_id, vin, frs, frs <> own AS via_tpv,
        row_number() OVER (PARTITION BY record_id ORDER BY vin, frs) = 1 AS chosen
    FROM (
        SELECT record_id, frs, frs AS own FROM tickets
        UNION
        SELECT record_id, concat(frs, '.', tpv).${to_code}, frs
        FROM tickets WHERE frs <> '' AND tpv <> '')
    JOIN vins USING (record_id) JOIN allowed USING (vin, frs)),
kept AS (
    SELECT record_id, coalesce(issue_key, '') AS issue_key, summary, found_datetime, matches.frs,
        tpv, coalesce(severity, '') AS severity, vin, coalesce(status, '') AS status,
        coalesce(program, '') AS program
    FROM tickets JOIN matches USING (record_id) WHERE chosen)
