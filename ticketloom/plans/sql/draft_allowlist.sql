WITH seen AS (
    SELECT ${vehicle} AS vin, frs.${to_code} AS frs, max(${found_day}) AS last_day,
        count(*) AS records
    FROM issue_rows GROUP BY 1, 2)
SELECT *, (row_number() OVER (PARTITION BY vin ORDER BY last_day DESC, frs))::INT AS entry_no
FROM seen WHERE last_day IS NOT NULL AND frs <> '' AND NOT regexp_matches(vin, '[\r\n]')
QUALIFY entry_no <= 2
