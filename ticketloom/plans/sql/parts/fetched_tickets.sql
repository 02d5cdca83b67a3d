WITH records AS (
    SELECT *, CASE WHEN json_type(try_cast(fields_json AS JSON)) = 'OBJECT'
                   THEN try_cast(fields_json AS JSON) END AS fields
    FROM raw_issues)
FROM (${cleaned_fields})
