WITH items AS MATERIALIZED (
    SELECT source_row AS id, trim(issue_key, ${space}) AS key, ${program} AS program, summary
    FROM issue_rows WHERE key <> ''),
counts AS MATERIALIZED (
    SELECT id, program, word, count(*) AS n, sum(n * n) OVER (PARTITION BY id) AS square
    FROM items, unnest(regexp_extract_all(lower(summary), '[\p{L}\p{M}\p{N}]+')) AS used(word)
    GROUP BY id, program, word),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b, round(sum(x.n * y.n) / sqrt(x.square * y.square), 12) AS similarity
    FROM counts AS x JOIN counts AS y USING (program, word) WHERE x.id <> y.id
    GROUP BY x.id, y.id, x.square, y.square HAVING similarity > 0.85)
SELECT id AS source_row, key AS issue_key, program, cluster_id, size
FROM (${linkage_labels}) WHERE size > 1
