WITH records AS (
    SELECT *, row_number() OVER (ORDER BY pull_id, issue_offset) AS record_id
    FROM (
        SELECT pull_id, start_at + place AS issue_offset,
            issues[place + 1] ->> 'key' AS issue_key, issues[place + 1] -> 'fields' AS fields
        FROM (FROM (${pull_paths}) QUALIFY bool_or(state = 'complete') OVER (PARTITION BY pull_id)),
            unnest(range(len(issues))) AS listed(place)))
FROM (${cleaned_fields})
