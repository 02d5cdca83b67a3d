WITH a AS MATERIALIZED (${usable_complaints}), b AS MATERIALIZED (${aligned_issues})
SELECT a.id AS complaint_id,
    (row_number() OVER (PARTITION BY a.id ORDER BY ${similarity} DESC, b.id))::INT AS hit_rank,
    b.id AS source_row, b.key AS issue_key, ${similarity} AS similarity
FROM a JOIN b USING (program) QUALIFY hit_rank <= 5
