WITH items AS MATERIALIZED (${aligned_issues})
SELECT a.id AS row_a, b.id AS row_b, program, a.key AS key_a, b.key AS key_b,
    ${similarity} AS similarity
FROM items AS a JOIN items AS b USING (program) WHERE a.id < b.id AND similarity > 0.85
