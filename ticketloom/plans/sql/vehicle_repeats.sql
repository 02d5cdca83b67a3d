WITH items AS MATERIALIZED (${aligned_issues})
SELECT a.id AS source_row, vin, b.id AS previous_row, (a.day - b.day)::INT AS days_between,
    ${similarity} AS similarity,
    CASE WHEN '' NOT IN (trim(a.frs, ${space}), trim(b.frs, ${space})) THEN a.frs = b.frs END
        AS same_frs
FROM items AS a JOIN items AS b USING (program, vin)
WHERE a.key <> b.key AND b.day < a.day AND similarity > 0.85
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.day DESC, b.id DESC) = 1
