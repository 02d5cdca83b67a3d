WITH states AS (
    SELECT ${program} AS program, widest,
        CASE WHEN trim(coalesce(summary, ''), ${space}) = '' THEN 'blank_summary'
             WHEN copies IS NULL THEN 'no_vector'
             WHEN source_row NOT IN (SELECT id FROM (${aligned_issues})) THEN 'faulty'
             WHEN trim(summary, ${space}) = trim(embedded, ${space}) THEN 'up_to_date'
             ELSE 'outdated' END AS state
    FROM issue_rows LEFT JOIN (
        SELECT source_row, count(*) AS copies, min(summary) AS embedded,
            max(len(embedding)) AS widest
        FROM issue_vectors GROUP BY source_row) USING (source_row))
SELECT program, count(*) AS issues,
    count(*) FILTER (state = 'blank_summary') AS blank_summary,
    count(*) FILTER (state = 'no_vector') AS no_vector,
    count(*) FILTER (state = 'faulty') AS faulty,
    count(*) FILTER (state = 'outdated') AS outdated,
    count(*) FILTER (state = 'up_to_date') AS up_to_date,
    max(widest)::INT AS max_dimension
FROM states GROUP BY program
