WITH a AS MATERIALIZED (${usable_complaints}), b AS MATERIALIZED (${aligned_issues})
SELECT a.id AS complaint_id, program, b.id AS source_row, b.key AS issue_key,
    ${similarity} AS similarity, count(*) OVER (PARTITION BY a.id) AS matches
FROM a JOIN b USING (program) WHERE similarity > 0.85
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY similarity DESC, b.id) = 1
