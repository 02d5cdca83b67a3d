SELECT * REPLACE (trim(issue_key, ${space}) AS issue_key)
FROM issue_rows AS stored
WHERE trim(stored.issue_key, ${space}) <> ''
QUALIFY source_row = max(source_row) OVER (PARTITION BY trim(stored.issue_key, ${space}))
