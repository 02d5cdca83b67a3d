SELECT DISTINCT file_id, team, listed_on, vin, frs
FROM (${allowlist_lines}) JOIN allowlist_files USING (file_id)
WHERE kind = 'entry' AND file_id NOT IN (SELECT file_id FROM (${allowlist_errors}))
