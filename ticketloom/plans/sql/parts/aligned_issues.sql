SELECT source_row AS id, trim(issue.issue_key, ${space}) AS key, ${program} AS program, embedding,
    issue.summary, frs, severity, status, ${vehicle} AS vin, ${found_day} AS day
FROM issue_rows AS issue JOIN issue_vectors USING (source_row)
WHERE vector_row NOT IN (SELECT vector_row FROM (${vector_faults}))
