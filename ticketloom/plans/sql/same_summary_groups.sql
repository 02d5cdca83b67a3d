WITH clean AS (
    SELECT source_row, ${program} AS program, trim(issue_key, ${space}) AS key,
        regexp_replace(lower(trim(summary, ${space})), '[' || ${space} || ']+', ' ', 'g')
            AS summary_text
    FROM issue_rows WHERE key <> '' AND summary_text <> '')
SELECT program, summary_text, count(DISTINCT key) AS issues, count(*) AS records,
    min(source_row) AS first_row, arg_min(key, source_row) AS first_key
FROM clean GROUP BY program, summary_text HAVING issues > 1
