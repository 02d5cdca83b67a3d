WITH clean AS (
    SELECT ${program} AS p, trim(coalesce(severity, ''), ${space}) AS v,
        trim(coalesce(status, ''), ${space}) AS s, ${vehicle} AS vin
    FROM (${current_issues}))
SELECT (3 - grouping(p) - grouping(v) - grouping(s))::INT AS depth, coalesce(p, '<All>') AS program,
    coalesce(v, '<All>') AS severity, coalesce(s, '<All>') AS status, count(*) AS issues,
    count(DISTINCT vin) AS vehicles
FROM clean GROUP BY ROLLUP (p, v, s)
