SELECT if(grouping(team) = 1, 'all', 'team') AS scope, coalesce(team, '') AS team,
    count(DISTINCT file_id) AS files, count(*) FILTER (vin IS NULL) AS refused_files,
    count(DISTINCT (vin, frs)) FILTER (vin IS NOT NULL) AS pairs, count(DISTINCT vin) AS vins
FROM allowlist_files LEFT JOIN (${accepted_entries}) USING (file_id, team)
GROUP BY ROLLUP (team)
