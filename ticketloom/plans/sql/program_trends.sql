WITH weekly AS (
    SELECT ${program} AS program, date_trunc('week', ${found_day})::DATE AS week_start,
        count(*) AS issues
    FROM (${current_issues}) WHERE week_start IS NOT NULL GROUP BY 1, 2)
SELECT *,
    coalesce(sum(issues) OVER (
        weeks RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING), 0)::BIGINT
        AS previous_week,
    (sum(issues) OVER (weeks RANGE INTERVAL 21 DAYS PRECEDING))::BIGINT AS four_weeks,
    issues / sum(issues) OVER (PARTITION BY week_start) AS week_share
FROM weekly WINDOW weeks AS (PARTITION BY program ORDER BY week_start)
