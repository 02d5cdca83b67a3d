WITH items AS MATERIALIZED (${aligned_issues})
SELECT a.id AS source_row,
    (row_number() OVER (PARTITION BY a.id ORDER BY ${similarity} DESC, b.id))::INT AS hit_rank,
    b.id AS hit_row, b.key AS hit_key, ${similarity} AS similarity
FROM items AS a JOIN items AS b USING (program) WHERE a.key <> b.key QUALIFY hit_rank <= 5
