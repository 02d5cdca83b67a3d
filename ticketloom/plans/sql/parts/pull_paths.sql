WITH RECURSIVE latest AS (
    SELECT *, CASE WHEN http_status < 400 THEN try_cast(body AS JSON) END AS page,
        coalesce(json_extract(page, '$.issues[*]'), []) AS issues
    FROM search_pages
    QUALIFY page_id = max(page_id) OVER (PARTITION BY pull_id, start_at)),
steps AS MATERIALIZED (
    SELECT pull_id, start_at, issues,
        CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
             WHEN json_type(page) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
             WHEN len(issues) = 0 THEN 'complete'
             WHEN json_type(page, 'total') IN ('BIGINT', 'UBIGINT')
                  AND start_at + len(issues) >= try_cast(page ->> 'total' AS HUGEINT) THEN 'complete'
             ELSE 'missing_page' END AS state
    FROM latest),
path AS (
    FROM steps WHERE start_at = 0
    UNION ALL
    SELECT steps.* FROM path JOIN steps
        ON steps.pull_id = path.pull_id AND steps.start_at = path.start_at + len(path.issues)
    WHERE path.state = 'missing_page')
FROM path
